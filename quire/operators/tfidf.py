"""Relational TF-IDF: terms, vocabulary, IDF, unit vectors and cosine search.

Vectors are long-form rows ``(id, term, weight)`` rather than MLlib vectors,
so every step is a join or an aggregate that Spark can partition:

* term counts per book come from ``explode`` + ``groupBy(id, term)``; all
  tokens of a book come from one input row, so the partial aggregate inside
  the scan task already collapses them to one row per distinct term;
* the vocabulary is capped at ``vocab_size`` terms, which bounds everything
  that is broadcast (the model and any single query vector);
* dot products are joins on the term followed by a sum per pair.  Terms of
  zero weight (IDF 0: present in every book) are dropped before the join.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.header import file_name
from quire.functions.text import body_terms, strip_boilerplate
from quire.session import materialize

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MIN_DF = 2.0

# Similarities and weights are reported, and ranked, at this many decimals.
# Sums of the same products in a different order differ in the last bits, so
# exact copies of a book would otherwise rank by rounding noise instead of
# by path; at 9 decimals they tie and the tie-break decides.
REPORT_DECIMALS = 9

# Candidates and queries that are multiplied at once, as dense matrices: over a
# vocabulary of 10,000 terms they take 80 and 20 MB in a task.
BLOCK_ROWS = 1024
QUERIES_AT_ONCE = 256

# Terms of the query vectors that are sent to the tasks at once, 12 bytes each.
SENT_TERMS = 4_000_000

# Answers that a task holds before it hands them on.
HELD_ANSWERS = 2_000_000


def reported(col) -> Column:
    """A similarity or weight rounded to ``REPORT_DECIMALS`` places."""
    return F.round(col if isinstance(col, Column) else F.col(col), REPORT_DECIMALS)


# ------------------------------------------------------------------ terms

def book_bodies(books: DataFrame) -> DataFrame:
    """(file_path, body): text between the start and end markers."""
    return books.select("file_path", strip_boilerplate("text").alias("body"))


def book_tokens(books: DataFrame) -> DataFrame:
    """(file_path, pos, term): ordered body terms, stop words removed, repeats kept."""
    return books.select("file_path", F.posexplode(body_terms("text")).alias("pos", "term")) \
        .select("file_path", F.col("pos").cast("int"), "term")


def term_counts(docs: DataFrame, id_col: str = "file_path", text_col: str = "text") -> DataFrame:
    """(id, term, tf): occurrences of every body term in every document."""
    exploded = docs.select(F.col(id_col).alias("id"), F.explode(body_terms(text_col)).alias("term"))
    return exploded.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """(term, total_count, doc_freq) over all documents, uncapped."""
    return counts.groupBy("term").agg(F.sum("tf").alias("total_count"),
                                      F.count(F.lit(1)).alias("doc_freq"))


# ------------------------------------------------------------------ model

def vocabulary(counts: DataFrame, n_docs, vocab_size: int = DEFAULT_VOCAB_SIZE,
               min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """(term, term_index, total_count, doc_freq): the capped vocabulary.

    Terms need ``doc_freq >= min_df`` (a fraction of the documents when
    ``min_df < 1``); the ``vocab_size`` terms with the most occurrences are
    kept, ties to the smaller term, and indexed from 0 in that order.  The
    cut is a per-partition top-k and a merge of at most ``vocab_size`` rows
    per partition, so the index is numbered over a bounded result.
    """
    return cap_vocabulary(document_frequencies(counts), n_docs, vocab_size, min_df)


def cap_vocabulary(frequencies: DataFrame, n_docs, vocab_size: int = DEFAULT_VOCAB_SIZE,
                   min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """``vocabulary`` from (term, total_count, doc_freq) of all terms."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(int(n_docs))
    threshold = n * F.lit(float(min_df)) if min_df < 1 else F.lit(float(min_df))
    df = frequencies.filter(F.col("doc_freq") >= threshold)
    order = [F.desc("total_count"), F.asc("term")]
    top = df.orderBy(*order).limit(int(vocab_size))
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        F.col("total_count").cast("long"), F.col("doc_freq").cast("long"))


def idf_weights(vocab: DataFrame, n_docs) -> DataFrame:
    """``vocab`` plus ``idf = ln((N + 1) / (doc_freq + 1))``, N counting every document."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(int(n_docs))
    return vocab.withColumn(
        "idf", F.log((n.cast("double") + 1.0) / (F.col("doc_freq").cast("double") + 1.0)))


def fit_model(counts: DataFrame, n_docs, vocab_size: int = DEFAULT_VOCAB_SIZE,
              min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """(term, term_index, total_count, doc_freq, idf): the fitted vocabulary and IDF.

    ``n_docs`` is the number of documents, as a number or a scalar Column.
    """
    return idf_weights(vocabulary(counts, n_docs, vocab_size, min_df), n_docs)


def save_model(model: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist a fitted model as Parquet (at most ``vocab_size`` rows, one file)."""
    model.coalesce(1).write.mode(mode).parquet(path)


def load_model(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def vocabulary_counts(counts: DataFrame, model: DataFrame) -> DataFrame:
    """(id, term, tf) restricted to the vocabulary; the model is size-capped, so broadcast."""
    return counts.join(F.broadcast(model.select("term")), "term", "left_semi") \
        .select("id", "term", "tf")


def tfidf_weights(counts: DataFrame, model: DataFrame) -> DataFrame:
    """(id, term, w): raw ``tf * idf`` for vocabulary terms (broadcast join on the term)."""
    return counts.join(F.broadcast(model.select("term", "idf")), "term").select(
        "id", "term", (F.col("tf") * F.col("idf")).alias("w"))


def l2_normalize(weights: DataFrame, value: str = "w") -> DataFrame:
    """(id, term, weight): each id's weights scaled to unit length; all-zero stays zero."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy("id")))
    return weights.select("id", "term", F.when(norm > 0, F.col(value) / norm)
                          .otherwise(F.lit(0.0)).alias("weight"))


def tfidf_vectors(counts: DataFrame, model: DataFrame) -> DataFrame:
    """(id, term, weight): tf * idf per vocabulary term, scaled to unit length per id."""
    return l2_normalize(tfidf_weights(counts, model))


def corpus_vectors(books: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE,
                   min_df: float = DEFAULT_MIN_DF):
    """Fit on ``books`` and apply to them: returns (model, counts, vectors).

    The per-book term counts feed both the fit and the vectors, so they are
    written once as a table (narrow rows, in the shared checkpoint folder)
    and the texts are tokenised a single time.
    """
    counts = materialize(term_counts(books), "term-counts")
    n_docs = books.select("file_path").agg(F.count(F.lit(1))).scalar()
    model = fit_model(counts, n_docs, vocab_size, min_df)
    vectors = tfidf_vectors(counts, model)
    return model, counts, vectors


# ------------------------------------------------------------------ search

def resolve_target(books: DataFrame, target: str) -> str:
    """The path of the one book whose file name is ``target``; ValueError otherwise."""
    hits = books.filter(file_name("file_path") == F.lit(target)).select("file_path").limit(2)
    found = [r[0] for r in hits.collect()]
    if len(found) != 1:
        what = "no book" if not found else "several books"
        raise ValueError(f"target {target!r} matches {what}; it must name exactly one")
    return found[0]


def document_vector(vectors: DataFrame, target_id: str) -> DataFrame:
    """(term, weight) of one document's vector; the filter reaches the scan."""
    return vectors.filter(F.col("id") == F.lit(target_id)).select("term", "weight")


def cosine_to_target(vectors: DataFrame, ids: DataFrame, target_id: str) -> DataFrame:
    """(id, similarity) for every id in ``ids``: dot product with the target's vector.

    The target vector has at most ``vocab_size`` terms, so it is broadcast;
    ids that share no weighted term with it score 0.0.
    """
    target = document_vector(vectors, target_id).filter(F.col("weight") > 0) \
        .select("term", F.col("weight").alias("tw"))
    dots = (vectors.filter(F.col("weight") > 0).join(F.broadcast(target), "term")
            .groupBy("id").agg(F.sum(F.col("weight") * F.col("tw")).alias("similarity")))
    return ids.join(dots, "id", "left").select(
        "id", reported(F.coalesce("similarity", F.lit(0.0))).alias("similarity"))


def _packed(vectors: DataFrame) -> DataFrame:
    """(id, codes, weights): every vector as one row, its terms as 64-bit hashes.

    A row that is sent to several tasks then costs 16 bytes a term, and numpy reads
    it without parsing strings.  A vector has at most as many terms as the vocabulary.
    """
    terms = vectors.filter(F.col("weight") > 0).groupBy(F.col("id").cast("string").alias("id")).agg(
        F.collect_list(F.struct(F.xxhash64("term").alias("code"), "weight")).alias("terms"))
    return terms.select("id", F.col("terms.code").alias("codes"), F.col("terms.weight").alias("weights"))


def _dense(codes, weights, terms: np.ndarray) -> np.ndarray:
    """Packed vectors as dense rows over the sorted codes ``terms``; other terms are left out."""
    lengths = np.array([0 if c is None else len(c) for c in codes], dtype=np.int64)
    matrix = np.zeros((len(lengths), len(terms)))
    if len(terms):
        for row in np.flatnonzero(lengths):  # one at a time: all places together take more than the matrix
            at = np.minimum(np.searchsorted(terms, codes[row]), len(terms) - 1)
            known = terms[at] == codes[row]
            matrix[row, at[known]] = weights[row][known]
    return matrix


def _members(groups, known: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1: which of the sorted groups ``known`` each list of groups holds."""
    return _dense(groups, [np.ones(len(g)) for g in groups], known)


def _codes(codes) -> np.ndarray:
    """The distinct terms of packed vectors, sorted."""
    found = np.zeros(0, np.int64)
    held = [c for c in codes if c is not None and len(c)]
    for a in range(0, len(held), 128):
        found = np.union1d(found, np.concatenate(held[a:a + 128]))
    return found


def best_columns(sims: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` greatest finite values, ties to the left."""
    keep = min(int(k.max(initial=0)), sims.shape[1])
    if keep < 1:
        return np.zeros(0, int), np.zeros(0, int)
    least = np.partition(sims, sims.shape[1] - keep, axis=1)[:, sims.shape[1] - keep]
    rows, cols = np.nonzero((sims >= least[:, None]) & np.isfinite(sims))
    order = np.lexsort((cols, -sims[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k[rows]
    return rows[kept], cols[kept]


def _sent_vectors(part: pd.DataFrame) -> tuple:
    """Packed query vectors end to end: their terms, ids, k, bounds, places of the terms and weights."""
    terms = _codes(part["codes"])
    held = [(c, w) for c, w in zip(part["codes"], part["weights"]) if c is not None]
    bounds = np.cumsum([0, *(0 if c is None else len(c) for c in part["codes"])])
    places = np.searchsorted(terms, np.concatenate([np.zeros(0, np.int64), *(c for c, _ in held)])).astype(np.int32)
    return (terms, part["id"].to_numpy(dtype=object), part["qk"].to_numpy(np.int64), bounds, places,
            np.concatenate([np.zeros(0), *(w for _, w in held)]))


def _sent_with_groups(part: pd.DataFrame) -> tuple:
    """``_sent_vectors`` and the queries' groups; queries of one group stand together, so they need the same candidates."""
    part = part.iloc[np.argsort([g.min() for g in part["groups"]], kind="stable")]
    return *_sent_vectors(part), part["groups"].tolist()


def _best_answers(sent: tuple, blocks, exclude_self: bool, decimals: int = REPORT_DECIMALS):
    """Each query's best candidates over all ``blocks`` of packed vectors, as tables (qid, id, similarity, qk).

    Where queries were sent with groups, only candidates that share one are scored.
    Similarities are rounded before they are ranked, and ties go to the smaller id.
    Only the best so far are held between blocks, so a query has at most ``qk``
    answers however many candidates there are; they are handed on earlier only
    where very large ``qk`` would fill the memory.
    """
    terms, ids, ks, bounds, places, weights, *groups = sent
    known = _codes(groups[0]) if groups else None
    best: dict[int, pd.DataFrame] = {}

    def answers():
        for found in best.values():
            rows = found["row"].to_numpy()
            yield pd.DataFrame({"qid": ids[rows], "id": found["id"].to_numpy(), "similarity": found["similarity"].to_numpy(),
                                "qk": ks[rows]})
        best.clear()

    for pdf in blocks:
        # Sorted by id, so column order is id order.
        pdf = pdf.sort_values("id", ignore_index=True)
        matrix, others = _dense(pdf["codes"], pdf["weights"], terms), pdf["id"].to_numpy(dtype=object)
        offered = _members(pdf["groups"], known) if groups else None
        for a in range(0, len(ids), QUERIES_AT_ONCE):
            ends = bounds[a:a + QUERIES_AT_ONCE + 1]
            own, held = ids[a:a + QUERIES_AT_ONCE], slice(ends[0], ends[-1])
            asked = np.zeros((len(own), len(terms)))
            asked[np.repeat(np.arange(len(own)), np.diff(ends)), places[held]] = weights[held]
            if groups:
                met = _members(groups[0][a:a + QUERIES_AT_ONCE], known) @ offered.T > 0
                near = np.flatnonzero(met.any(axis=0))
                sims = np.full(met.shape, -np.inf)
                sims[:, near] = np.round(asked @ matrix[near].T, decimals)
                sims[~met] = -np.inf
            else:
                sims = np.round(asked @ matrix.T, decimals)
            if exclude_self:
                sims[np.equal.outer(own, others)] = -np.inf
            rows, cols = best_columns(sims, ks[a:a + QUERIES_AT_ONCE])
            found = pd.DataFrame({"row": rows + a, "id": others[cols], "similarity": sims[rows, cols]})
            if a in best:
                found = pd.concat([best[a], found]).sort_values(["row", "similarity", "id"], ascending=[True, False, True])
                found = found[found.groupby("row").cumcount().to_numpy() < ks[found["row"]]]
            best[a] = found
        if sum(map(len, best.values())) > HELD_ANSWERS:
            yield from answers()
    yield from answers()


def _blocks(pdf: pd.DataFrame, rows: int):
    return (pdf.iloc[start:start + rows] for start in range(0, len(pdf), rows))


def _scan_top(sent, exclude_self: bool, decimals: int = REPORT_DECIMALS, block_rows: int | None = None):
    """Task body: the best candidates among the scanned vectors for every query that was sent."""

    def run(batches):
        return _best_answers(sent.value, (b for batch in batches for b in _blocks(batch, block_rows or BLOCK_ROWS)),
                             exclude_self, decimals)

    return run


@contextmanager
def _batches_of(spark, rows: int):
    """Hand at most ``rows`` rows at once to Python tasks, so that they hold few long rows however large the table is."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def search_by_scans(queries: DataFrame, corpus: DataFrame, prepare, task) -> DataFrame:
    """(qid, rank, id, similarity) of packed ``queries`` (with their number ``qk``) in a packed ``corpus``.

    Both are written once.  Then blocks of queries of up to ``SENT_TERMS`` terms are sent
    to all tasks in turn, and each scans the corpus where it lies: no vector is shuffled
    for the search, only the best rows of each scan are.  ``prepare`` makes what is sent
    from a block's rows, sorted by id, and ``task`` the task body from the broadcast variable.
    """
    spark = queries.sparkSession
    context = spark.sparkContext
    asked = materialize(queries, "queries")
    size, most = asked.agg(F.sum(F.coalesce(F.size("codes"), F.lit(0)) + 1), F.max("qk")).first()
    # Enough files for every core; a scan reads whole files.
    scanned = materialize(corpus.repartition(4 * context.defaultParallelism, "id"), "corpus")
    blocks = -(-(size or 0) // SENT_TERMS)
    nearest = Window.partitionBy("qid").orderBy(F.desc("similarity"), F.asc("id"))
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().to_pandas()
        sent = context.broadcast(prepare(part.sort_values("id", ignore_index=True)))
        top = scanned.mapInPandas(task(sent), "qid string, id string, similarity double, qk long")
        ranked = top.withColumn("rank", F.row_number().over(nearest)).filter(
            (F.col("rank") <= int(most)) & (F.col("rank") <= F.col("qk")))
        # Written at once, so that one block's queries are held at a time.
        with _batches_of(spark, BLOCK_ROWS):
            answers = materialize(ranked.select("qid", F.col("rank").cast("int"), "id", "similarity"), "neighbours")
        sent.destroy()
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return spark.createDataFrame([], "qid string, rank int, id string, similarity double")
    return found


def top_k_neighbours(queries: DataFrame, corpus: DataFrame, corpus_ids: DataFrame, k,
                     exclude_self: bool = True, query_k: DataFrame | None = None) -> DataFrame:
    """(qid, rank, id, similarity): each query's ``k`` corpus ids of highest dot product.

    ``queries`` and ``corpus`` are long-form unit vectors ``(id, term,
    weight)``; every id of ``corpus_ids`` is a candidate (ids without terms
    score 0), and queries without terms still get ``k`` neighbours.  Ties go
    to the smaller id.  With ``query_k`` (rows ``id, k``) each query gets its
    own ``k``, and a large ``k`` costs only its own query; ``k`` is then
    ignored.

    This is a blocked sparse-dense matrix product: blocks of queries are sent to
    the tasks, which multiply them with the corpus rows they scan as dense matrices
    (``search_by_scans``).  Similarities are rounded as they are reported.
    """
    q_ids = queries.select(F.col("id").cast("string").alias("id")).distinct()
    c_ids = corpus_ids.select(F.col("id").cast("string").alias("id")).distinct()
    if query_k is None:
        asked = q_ids.withColumn("qk", F.lit(int(k)).cast("long"))
    else:
        asked = q_ids.join(query_k.select(F.col("id").cast("string").alias("id"), F.col("k").cast("long").alias("qk")), "id")
    return search_by_scans(asked.join(_packed(queries), "id", "left"), c_ids.join(_packed(corpus), "id", "left"),
                           _sent_vectors, lambda sent: _scan_top(sent, exclude_self))


def top_k_in_groups(vectors: DataFrame, queries: DataFrame, candidates: DataFrame, k: int,
                    decimals: int = REPORT_DECIMALS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(qid, rank, id, similarity): each query's ``k`` most similar candidates of its own groups.

    ``queries`` and ``candidates`` place ids in groups, as distinct rows (id, group),
    and an id may be in several.  Only pairs that share a group are scored.  Ids
    without a vector score 0, ties go to the smaller id, and a query is no
    candidate of its own.

    Blocks of queries are sent to the tasks, which scan the candidates where they lie,
    ``block_rows`` at a time (``search_by_scans``), so the memory of a task doesn't grow
    with the groups and no vector is copied for each of its groups.
    """
    packed = _packed(vectors)

    def placed(members: DataFrame) -> DataFrame:
        groups = members.filter(F.col("group").isNotNull()).groupBy(F.col("id").cast("string").alias("id")).agg(
            F.collect_set(F.xxhash64("group")).alias("groups"))
        return groups.join(packed, "id", "left")

    return search_by_scans(placed(queries).withColumn("qk", F.lit(int(k)).cast("long")), placed(candidates),
                           _sent_with_groups, lambda sent: _scan_top(sent, True, decimals, block_rows))


def similar_books(books: DataFrame, target: str, k: int = 5,
                  vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: float = DEFAULT_MIN_DF):
    """(rank, id, similarity): the ``k`` books most similar to the one named ``target``.

    ``books`` has ``file_path`` and ``text``; the target is named by file
    name and must match exactly one book.  Ties go to the smaller path.
    """
    target_id = resolve_target(books, target)
    _, _, vectors = corpus_vectors(books, vocab_size, min_df)
    ids = books.select(F.col("file_path").alias("id"))
    sims = cosine_to_target(vectors, ids, target_id).filter(
        file_name("id") != F.lit(target))
    order = [F.desc("similarity"), F.asc("id")]
    return sims.orderBy(*order).limit(int(k)).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id",
        "similarity")


def keywords(vectors: DataFrame, k: int = 10) -> DataFrame:
    """(id, rank, term, weight): each document's ``k`` heaviest positive terms."""
    w = Window.partitionBy("id").orderBy(F.desc("weight"), F.asc("term"))
    return (vectors.filter(F.col("weight") > 0)
            .select("id", "term", reported("weight").alias("weight"))
            .select("id", "term", "weight", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= int(k))
            .select("id", F.col("rank").cast("int"), "term", "weight"))


def combine_vectors(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the vectors of the ids in each group, then scale to unit length.

    ``groups`` maps ``id`` to ``group``; the result is ``(id=group, term, weight)``.
    """
    summed = (vectors.join(groups, "id").groupBy("group", "term")
              .agg(F.sum("weight").alias("w")))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("group")))
    return summed.select(F.col("group").alias("id"), "term",
                         F.when(norm > 0, F.col("w") / norm).otherwise(F.lit(0.0)).alias("weight"))


def word_collocations(books: DataFrame) -> DataFrame:
    """(first_term, second_term, n, lift) of all neighbouring terms.

    ``lift`` is how many times more often the pair stands together than its
    terms' frequencies suggest.  Texts are read once for the pair counts;
    the terms' totals are sums over those.
    """
    terms = books.select(body_terms("text").alias("terms"))
    n = F.greatest(F.size("terms") - 1, F.lit(0))
    pairs = terms.select(F.explode(F.arrays_zip(
        F.slice("terms", F.lit(1), n).alias("first_term"),
        F.slice("terms", F.lit(2), n).alias("second_term"))).alias("p"))
    counts = materialize(pairs.select(F.col("p")["first_term"].alias("first_term"),
                                      F.col("p")["second_term"].alias("second_term"))
                         .groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("n")), "pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("first_term").agg(F.sum("n").alias("a"))
    seconds = counts.groupBy("second_term").agg(F.sum("n").alias("b"))
    return counts.join(firsts, "first_term").join(seconds, "second_term").select(
        "first_term", "second_term", "n",
        (F.col("n").cast("double") * total / (F.col("a").cast("double") * F.col("b"))).alias("lift"))
