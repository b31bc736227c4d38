"""The author-influence graph: authors linked by closeness of release years.

An edge runs from author ``a`` (active in year ``ya``) to a different author
``b`` (active in ``yb``) when ``ya < yb <= ya + window``.  The edge list is
quadratic in the authors of neighbouring years, so only ``influence_edges``
materialises it, and it does so as an equi-join on the year (each author-year
is expanded to the ``window`` years it reaches), never as a theta join.

Everything else works on *year-set classes*.  Whether ``a`` links to ``b``
depends only on their sets of active years, so authors with the same year
set are interchangeable: they have the same degrees, reach and PageRank.  The
class table is small (at most a few hundred classes per thousand authors,
because most authors have one or two years) and class-to-class reachability
is again an equi-join on the year.  Author-level answers are then one join
of authors to their class.  A class reaches itself when two of its years lie
within the window; then each member links to the other members, but not to
itself, which is the ``- self`` correction below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.metadata import books_with_fields
from quire.session import materialize

DEFAULT_WINDOW = 5
YEAR_SALTS = 4


def _cut(df: DataFrame, name: str = "influence") -> DataFrame:
    """Materialise a small, reused intermediate as a table in the shared folder.

    Downstream branches then read it instead of re-running the scan and the
    header regexes, and a lost executor cannot force a recomputation.
    """
    return materialize(df, name)


def _check_window(window: int) -> None:
    if int(window) < 1:
        raise ValueError("window must be at least 1 year")


def author_years(meta: DataFrame) -> DataFrame:
    """Distinct (author, year) pairs of books with an author and a release year."""
    return (books_with_fields(meta, "author", "release_year")
            .select("author", F.col("release_year").alias("year")).distinct())


def influence_edges(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Every edge (influencer, follower, year_a, year_b), as an equi-join on the later year.

    The followers of a year are split by a salt, so a popular year is shared by several tasks.
    """
    _check_window(window)
    salts = F.explode(F.array(*[F.lit(i) for i in range(YEAR_SALTS)])).alias("salt")
    src = ay.select(F.col("author").alias("influencer"), F.col("year").alias("year_a"),
                    F.explode(F.sequence(F.col("year") + 1, F.col("year") + int(window)))
                    .alias("year_b")).select("*", salts)
    dst = ay.select(F.col("author").alias("follower"), F.col("year").alias("year_b"),
                    F.pmod(F.xxhash64("author"), F.lit(YEAR_SALTS)).cast("int").alias("salt"))
    return (src.join(dst, ["year_b", "salt"]).filter(F.col("influencer") != F.col("follower"))
            .select("influencer", "follower", "year_a", "year_b"))


# ------------------------------------------------------------ year-set classes

def author_classes(ay: DataFrame) -> DataFrame:
    """(author, cls): each author's class key, the sorted list of its years."""
    return ay.groupBy("author").agg(
        F.array_join(F.sort_array(F.collect_set(F.col("year").cast("string"))), ",")
        .alias("cls"))


def _class_table(authors: DataFrame) -> DataFrame:
    """(cls, size, years): one row per distinct year set."""
    return authors.groupBy("cls").agg(F.count(F.lit(1)).alias("size")).select(
        "cls", "size", F.transform(F.split("cls", ","), lambda y: y.cast("int")).alias("years"))


def reached_years(classes: DataFrame, windows) -> DataFrame:
    """(window, src, src_size, reach): the years that a class reaches, sorted, per window length."""
    for w in windows:
        _check_window(w)
    reach = F.array_distinct(F.flatten(F.transform("years", lambda y: F.sequence(y + 1, y + F.col("window")))))
    return classes.select(
        F.col("cls").alias("src"), F.col("size").alias("src_size"), "years",
        F.explode(F.array(*[F.lit(int(w)) for w in windows])).alias("window"),
    ).select("window", "src", "src_size", F.array_sort(reach).alias("reach"))


def links_to_reached(reached: DataFrame, classes: DataFrame) -> DataFrame:
    """(window, src, dst, src_size, dst_size): each class ``dst`` with a year in the reach of ``src``.

    A pair meets at every shared year but is kept at the first one only, so it
    comes out once without a ``distinct`` over all pairs, and sums over it are
    combined inside the join's tasks.  Popular years are split by a salt.
    """
    salts = F.array(*[F.lit(i) for i in range(YEAR_SALTS)])
    src = (reached.select("*", F.posexplode("reach").alias("before", "ry"))
           .select("window", "src", "src_size", F.slice("reach", F.lit(1), F.col("before")).alias("earlier"), "ry",
                   F.explode(salts).alias("salt")))
    dst = classes.select(F.col("cls").alias("dst"), F.col("size").alias("dst_size"), "years",
                         F.explode("years").alias("ry"),
                         F.pmod(F.xxhash64("cls"), F.lit(YEAR_SALTS)).cast("int").alias("salt"))
    return (src.join(dst, ["ry", "salt"]).filter(~F.arrays_overlap("earlier", "years"))
            .select("window", "src", "dst", "src_size", "dst_size"))


def class_links(classes: DataFrame, windows) -> DataFrame:
    """(window, src, dst, src_size, dst_size): class ``dst`` has a year that ``src`` reaches.

    ``windows`` is a list of window lengths; each gives its own link set.
    """
    return links_to_reached(reached_years(classes, windows), classes)


def class_degrees(links: DataFrame) -> DataFrame:
    """(window, cls, out_degree, in_degree) for every class with a link in or out."""
    others = F.when(F.col("src") == F.col("dst"), F.lit(-1)).otherwise(F.lit(0))
    none = F.lit(0).cast("long")
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("cls"), (F.col("dst_size") + others).alias("to"), none.alias("from")),
        F.struct(F.col("dst").alias("cls"), none.alias("to"), (F.col("src_size") + others).alias("from"))))
    return links.select("window", ends.alias("end")).groupBy("window", F.col("end.cls").alias("cls")).agg(
        F.sum("end.to").alias("out_degree"), F.sum("end.from").alias("in_degree"))


def degree_by_window(ay: DataFrame, windows=tuple(range(1, 11))) -> DataFrame:
    """(window, author, out_degree, in_degree) for authors with an edge at that window."""
    authors = author_classes(ay)
    degrees = class_degrees(class_links(_class_table(authors), list(windows)))
    return (authors.join(degrees, "cls")
            .filter((F.col("out_degree") > 0) | (F.col("in_degree") > 0))
            .select(F.col("window").cast("int"), "author", "out_degree", "in_degree"))


def out_degree(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(influencer, out_degree_count): distinct followers, for authors with any."""
    d = degree_by_window(ay, [window])
    return d.filter(F.col("out_degree") > 0).select(
        F.col("author").alias("influencer"), F.col("out_degree").alias("out_degree_count"))


def in_degree(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(follower, in_degree_count): distinct influencers, for authors with any."""
    d = degree_by_window(ay, [window])
    return d.filter(F.col("in_degree") > 0).select(
        F.col("author").alias("follower"), F.col("in_degree").alias("in_degree_count"))


def top_ranked(scores: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """(rank, author, degree): the ``k`` highest scores, ties to the smaller key.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    at most ``k`` rows per partition; the rank is numbered over those ``k``.
    """
    top = scores.orderBy(F.desc(score), F.asc(key)).limit(int(k))
    w = Window.orderBy(F.desc(score), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col(key).alias("author"), F.col(score).alias("degree"))


def top_authors(ay: DataFrame, direction: str, k: int = 5,
                window: int = DEFAULT_WINDOW) -> DataFrame:
    """(rank, author, degree): the most influential ('out') or most influenced ('in')."""
    if direction == "out":
        return top_ranked(out_degree(ay, window), "influencer", "out_degree_count", k)
    if direction == "in":
        return top_ranked(in_degree(ay, window), "follower", "in_degree_count", k)
    raise ValueError("direction must be 'out' or 'in'")


def top_both_ways(degrees: DataFrame, k: int = 5) -> DataFrame:
    """(direction, rank, author, degree): the ``k`` highest out-degrees ('out') and in-degrees ('in').

    Each task keeps its own first ``k`` per direction before the shuffle.
    """
    ways = F.explode(F.array(*[F.struct(F.lit(way).alias("direction"), F.col(f"{way}_degree").alias("degree"))
                               for way in ("out", "in")]))
    order = Window.partitionBy("direction").orderBy(F.desc("degree"), "author")
    return (degrees.select("author", ways.alias("way")).select("author", "way.*").filter(F.col("degree") > 0)
            .withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= int(k))
            .select("direction", "rank", "author", "degree"))


def mutual_pairs(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(author_a, author_b), a < b: authors with edges in both directions.

    Two classes are mutual when each reaches the other; every author pair
    across them (or within one self-reaching class) is then mutual.  The
    output is the pair list itself, produced by joining members to the
    mutual class pairs.
    """
    authors = author_classes(ay)
    links = class_links(_class_table(authors), [window]).select("src", "dst")
    back = links.select(F.col("src").alias("dst"), F.col("dst").alias("src"))
    mutual = links.join(back, ["src", "dst"]).filter(F.col("src") <= F.col("dst"))
    a = authors.select(F.col("author").alias("x"), F.col("cls").alias("src"))
    b = authors.select(F.col("author").alias("y"), F.col("cls").alias("dst"))
    # Every author has one class, so only pairs inside a class would come out twice.
    once = (F.col("src") < F.col("dst")) | (F.col("x") < F.col("y"))
    return mutual.join(a, "src").join(b, "dst").filter(once).select(
        F.least("x", "y").alias("author_a"), F.greatest("x", "y").alias("author_b"))


def edges_per_year(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(year_a, year_b, n_edges, n_authors) without building the edges.

    With ``A(y)`` the authors of year ``y`` and ``both`` the authors active
    in both years, a year pair has ``|A(ya)|*|A(yb)| - both`` edges; its
    influencers are all of ``A(ya)`` unless ``A(yb)`` is a single author who
    is also in ``A(ya)``.
    """
    _check_window(window)
    counts = ay.groupBy("year").agg(F.count(F.lit(1)).alias("cnt"))
    pairs = counts.select(
        F.col("year").alias("year_a"), F.col("cnt").alias("cnt_a"),
        F.explode(F.sequence(F.col("year") + 1, F.col("year") + int(window))).alias("year_b"),
    ).join(counts.select(F.col("year").alias("year_b"), F.col("cnt").alias("cnt_b")), "year_b")
    shared = (ay.select("author", F.col("year").alias("year_a"),
                        F.explode(F.sequence(F.col("year") + 1, F.col("year") + int(window)))
                        .alias("year_b"))
              .join(ay.select("author", F.col("year").alias("year_b")), ["author", "year_b"])
              .groupBy("year_a", "year_b").agg(F.count(F.lit(1)).alias("both")))
    res = pairs.join(shared, ["year_a", "year_b"], "left").fillna(0, ["both"])
    return res.select(
        "year_a", "year_b",
        (F.col("cnt_a") * F.col("cnt_b") - F.col("both")).alias("n_edges"),
        F.when(F.col("cnt_b") >= 2, F.col("cnt_a")).otherwise(F.col("cnt_a") - F.col("both"))
        .alias("n_authors"),
    ).filter(F.col("n_edges") > 0)


def reach_two_hops(ay: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """(author, reach_1, reach_2): distinct others reached by one, or one or two, edges.

    At class level the classes reachable in two hops are the links of the
    linked classes; member counts of those classes, minus the author itself,
    give the reach.  (An intermediate author is never the source itself
    unless its class has other members, and a class reached only through a
    lone member is already counted at one hop.)
    """
    authors = author_classes(ay)
    classes = _class_table(authors)
    once = reached_years(classes, [window])
    # Years reached from each year's classes, then from every year in a class's reach.
    onward = (classes.select(F.col("cls").alias("src"), F.explode("years").alias("year"))
              .join(once.select("src", F.explode("reach").alias("next")), "src")
              .select("year", "next").distinct())
    second = (once.select("window", "src", "src_size", F.explode("reach").alias("year")).join(onward, "year")
              .select("window", "src", "src_size", F.col("next").alias("year")))
    twice = (second.unionByName(once.select("window", "src", "src_size", F.explode("reach").alias("year")))
             .groupBy("window", "src", "src_size").agg(F.array_sort(F.collect_set("year")).alias("reach")))
    links, within2 = links_to_reached(once, classes), links_to_reached(twice, classes)

    def reach(df, name):
        self_hit = F.when(F.col("src") == F.col("dst"), F.lit(1)).otherwise(F.lit(0))
        return df.groupBy("src").agg((F.sum("dst_size") - F.sum(self_hit)).alias(name))

    per_class = reach(links, "reach_1").join(reach(within2, "reach_2"), "src")
    return (authors.join(per_class.withColumnRenamed("src", "cls"), "cls")
            .filter(F.col("reach_1") > 0)
            .select("author", F.col("reach_1").cast("long"), F.col("reach_2").cast("long")))


def influence_components(ay: DataFrame, window: int = DEFAULT_WINDOW,
                         max_iterations: int = 1000) -> DataFrame:
    """(author, component, component_size) of the undirected influence graph.

    Authors ``a`` and ``b`` are linked when some of their years are 1 to
    ``window`` apart.  If a year pair carries at least one edge, all authors
    of both years are connected to each other, so components are found on a
    graph of *years*: year pairs with an edge, plus, for each author, links
    between its own edge-carrying years.  Years have four digits, so this
    graph has at most 10,000 nodes however large the corpus; min-label
    propagation with pointer jumping labels it in about log2(diameter)
    rounds.
    Authors without an edge-carrying year are components of their own.
    """
    live_pairs = edges_per_year(ay, window).select("year_a", "year_b")
    live_years = (live_pairs.select(F.col("year_a").alias("year"))
                  .union(live_pairs.select(F.col("year_b").alias("year"))).distinct())
    author_live = ay.join(live_years, "year")
    anchor = author_live.groupBy("author").agg(F.min("year").alias("anchor"))
    via_author = (author_live.join(anchor, "author")
                  .select(F.col("anchor").alias("year_a"), F.col("year").alias("year_b"))
                  .filter(F.col("year_a") != F.col("year_b")))
    edges = live_pairs.union(via_author).distinct()
    edges = _cut(edges.union(edges.select("year_b", "year_a")).distinct()
                 .toDF("y", "nbr"), "components")
    labels = live_years.select(F.col("year").alias("y"), F.col("year").alias("label"))
    for _ in range(max_iterations):
        # One propagation step (each year takes the smallest label among its
        # neighbours), then pointer jumping (each year takes its label's
        # label), so labels spread over distance 2^k after k rounds.
        proposed = (edges.join(labels.withColumnRenamed("y", "nbr")
                               .withColumnRenamed("label", "nlabel"), "nbr")
                    .groupBy("y").agg(F.min("nlabel").alias("nlabel")))
        stepped = labels.join(proposed, "y", "left").select(
            "y", "label", F.least("label", F.coalesce("nlabel", "label")).alias("step"))
        jumped = stepped.join(stepped.select(F.col("y").alias("step"),
                                             F.col("step").alias("jump")), "step", "left")
        updated = _cut(jumped.select(
            "y", F.least("step", F.coalesce("jump", "step")).alias("label"),
            (F.least("step", F.coalesce("jump", "step")) < F.col("label")).alias("changed")),
            "components")
        labels = updated.select("y", "label")
        if updated.filter(F.col("changed")).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_iterations} rounds")
    comp_of = (author_live.join(labels.withColumnRenamed("y", "year"), "year")
               .groupBy("author").agg(F.min("label").alias("label")))
    everyone = ay.select("author").distinct().join(comp_of, "author", "left")
    keyed = everyone.select("author", F.coalesce(
        F.concat(F.lit("y"), F.col("label").cast("string")),
        F.concat(F.lit("a"), F.col("author"))).alias("key"))
    # Name and size per component by a partial aggregate joined back (one
    # component usually holds most authors, so no window over it).
    keyed = _cut(keyed, "components")
    sizes = keyed.groupBy("key").agg(F.min("author").alias("component"),
                                     F.count(F.lit(1)).alias("component_size"))
    return keyed.join(sizes, "key").select("author", "component", "component_size")


def author_pagerank(ay: DataFrame, window: int = DEFAULT_WINDOW, damping: float = 0.85,
                    tolerance: float = 1e-9, max_iterations: int = 1000,
                    check_every: int = 20) -> DataFrame:
    """(author, score): PageRank of the distinct-pair influence graph.

    With teleport and dangling mass both spread evenly, the PageRank vector
    is proportional to the solution of ``y = 1/V + damping * M y`` where
    ``M`` holds only the real links (the dangling term is a multiple of the
    teleport vector), so the iteration needs no global sum; the result is
    normalised once at the end.  Members of a class share one score, so the
    iteration runs over classes: a node of class ``T`` receives
    ``(|S| - [S = T]) * y_S / d_S`` from each linked class ``S``.  Each
    round reads the iterate once (a join with the static flow table, which
    carries a zero-flow self row per class so no class drops out); lineage
    is cut by writing the iterate every ``check_every`` rounds, when the
    largest relative change of a round is tested against ``tolerance`` (the
    remaining error is then below ``tolerance * damping / (1 - damping)``).
    """
    authors = author_classes(ay)
    classes = _class_table(authors)
    links = class_links(classes, [window]).select("src", "dst", "src_size")
    self_link = F.when(F.col("src") == F.col("dst"), F.lit(1)).otherwise(F.lit(0))
    sizes = classes.select(F.col("cls").alias("dst"), F.col("size").alias("dst_size"))
    outdeg = (links.join(sizes, "dst").groupBy("src")
              .agg((F.sum("dst_size") - F.sum(self_link)).alias("d")))
    nodes = _cut(classes.select("cls", "size"), "pagerank")
    n_nodes = nodes.agg(F.sum("size")).first()[0] or 0
    if n_nodes == 0:
        return authors.select("author", F.lit(0.0).alias("score")).limit(0)
    link_flows = links.join(outdeg.filter(F.col("d") > 0), "src").select(
        "src", "dst", ((F.col("src_size") - self_link) / F.col("d")).alias("f"))
    self_rows = nodes.select(F.col("cls").alias("src"), F.col("cls").alias("dst"),
                             F.lit(0.0).alias("f"))
    flows = _cut(link_flows.unionByName(self_rows), "pagerank")
    y = nodes.select("cls", "size", F.lit(1.0 / n_nodes).alias("y"))
    for i in range(1, max_iterations + 1):
        moved = flows.join(y.select(F.col("cls").alias("src"), F.col("y").alias("src_y")), "src")
        inflow = moved.groupBy(F.col("dst").alias("cls")).agg(
            F.sum(F.col("f") * F.col("src_y")).alias("s"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("src_y"))).alias("prev"))
        y = inflow.join(nodes, "cls").select(
            "cls", "size", (1.0 / n_nodes + damping * F.col("s")).alias("y"), "prev")
        if i % check_every == 0 or i == max_iterations:
            y = _cut(y, "pagerank")
            delta = y.agg(F.max(F.abs(F.col("y") - F.col("prev")) / F.col("y"))).first()[0]
            y = y.drop("prev")
            if delta is not None and delta < tolerance:
                break
        else:
            y = y.drop("prev")
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")
    total = y.agg(F.sum(F.col("y") * F.col("size"))).scalar()
    return authors.join(y.select("cls", (F.col("y") / total).alias("score")), "cls") \
        .select("author", "score")
