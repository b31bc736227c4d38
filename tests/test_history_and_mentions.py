"""Corpus history, mentioned titles, repaired words and search inside groups, also on invented rows."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest

from comparing import assert_same_rows, duck, tables_dir
from quire.operators import history, passages, spelling, tfidf
from quire.operators.corpus import corpus_upsert
from quire.plans import corpus_jobs as C
from quire.plans import passage_jobs as P
from quire.sources.tables import read_current

FILES = "file_path string, text string, file_size bigint, modified_at timestamp"
ARRIVALS = "arrival_id bigint, arrived_at timestamp, file_path string, action string, text string, modified_at timestamp"


def day(n: float) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_history_matches_sql(spark, sf):
    expected = duck(tables_dir(sf), C.CORPUS_HISTORY_SQL)
    assert any(r[3] for r in expected) and any(r[4] for r in expected)
    assert_same_rows(C.corpus_history(spark, tables_dir(sf)), expected)


def test_history_repeats_the_upsert_of_every_time(spark):
    """Invented deliveries: few paths, times and texts, so that ties, repeats and returns are common."""
    rng = random.Random(4)
    files = spark.createDataFrame([(p, "first", 5, day(2)) for p in "abc"], FILES)
    log = [(i, day(rng.randrange(12) / 2), rng.choice("abcde"), rng.choice(["put", "PUT ", "delete", "move", None]),
            rng.choice(["first", "x", "", None]), rng.choice([day(n) for n in range(5)] + [None])) for i in range(70)]
    arrivals = spark.createDataFrame(log + log[:20], ARRIVALS)
    found = history.corpus_history(files, arrivals).cache()
    for at in (day(-1), day(0), day(1.5), day(3.2), day(9)):
        expected = corpus_upsert(files, arrivals.filter(arrivals.arrived_at <= at)).drop("file_size").collect()
        assert_same_rows(history.corpus_as_of(found, at), [tuple(r) for r in expected])
    spans = sorted(found.collect(), key=lambda r: (r.file_path, r.valid_from or day(-9)))
    for a, b in zip(spans, spans[1:]):
        if a.file_path == b.file_path:
            assert a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or (a.text, a.modified_at) != (b.text, b.modified_at)


def test_history_is_published(spark, odd):
    path = tempfile.mkdtemp(prefix="quire-history-") + "/history"
    C.run_corpus_history(spark, odd, path)
    assert read_current(spark, path).filter("valid_from IS NULL").count() == C.history.corpus_as_of(
        read_current(spark, path), datetime.datetime(1900, 1, 1)).count() > 0


def book(title: str, body: str) -> str:
    return f"Title: {title}\nAuthor: A\n*** START OF\n{body}\n*** END OF\nThe Old Man"


def test_title_mentions_of_invented_books(spark):
    texts = {
        "a": book("The Old Man", "The old man; THE\nold man and the sea. A sea of grass: a sea of grass, a sea of"),
        "b": book("The Old Man and the Sea", "Emma met the old, man and the old man and the sea"),
        "c": book("Emma", "the old ma n"), "d": book("the  old man!", "the old man"),
        "e": book("A sea of", "a sea a sea of a sea of a"), "f": book("of a sea of a", "of a sea of a sea of a"),
        "g": book("", ""), "h": "the old man and the sea"}
    books = spark.createDataFrame(list(texts.items()), "file_path string, text string")

    def words(text):
        return "".join(c for c in text.lower() if c in "abcdefghijklmnopqrstuvwxyz \n").split()

    titles = {p: tuple(words(t[7:t.index("\n")])) if t.startswith("Title") else () for p, t in texts.items()}
    expected = []
    for path, text in texts.items():
        body = words(text.split("*** START OF")[-1].split("*** END OF")[0])
        for title in {t for t in titles.values() if len(t) > 1} - {titles[path]}:
            n = sum(tuple(body[i:i + len(title)]) == title for i in range(len(body)))
            expected += [(path, " ".join(title), n)] if n else []
    assert len(expected) > 6
    assert_same_rows(passages.title_mentions(books), expected)
    assert passages.title_mentions(books.filter("file_path = 'c'")).count() == 0


def test_title_mentions_match_sql(spark, odd):
    assert_same_rows(P.title_mentions(spark, odd), duck(odd, P.TITLE_MENTIONS_SQL))


def test_repair_of_invented_words(spark):
    """The damaged words are made up; candidates need a non-ASCII letter at each lost place."""
    text = "café café cafè CAF� cafe caf�, �t� été ôté na�ve дом дым д�м ��� d�m été"
    found = spelling.lost_character_repair(spark.createDataFrame([(text,), (None,), ("",)], "text string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("caf�", 2, "café", 2), ("�t�", 1, "été", 2), ("na�ve", 1, None, 0),
        ("д�м", 1, "дом", 1), ("���", 1, "дом", 1), ("d�m", 1, None, 0)])


def test_search_inside_groups(spark):
    rng = random.Random(1)
    vectors = {f"v{i}": {t: rng.random() for t in rng.sample("abcdefgh", 3)} for i in range(40)}
    vectors["v7"] = {}
    asked = [(f"v{i}", g) for i in range(20) for g in rng.sample(range(5), 2)]
    offered = [(f"v{i}", g) for i in range(40) for g in rng.sample(range(1, 6), 2)]
    found = tfidf.top_k_in_groups(
        spark.createDataFrame([(i, t, w) for i, v in vectors.items() for t, w in v.items()], "id string, term string, weight double"),
        spark.createDataFrame(asked, "id string, group int"), spark.createDataFrame(offered, "id string, group int"), 3, block_rows=4)
    expected = []
    for q in {i for i, _ in asked}:
        pairs = {c for i, g in asked if i == q for c, h in offered if g == h and c != q}
        scores = sorted((-round(sum(w * vectors[c].get(t, 0) for t, w in vectors[q].items()), 9), c) for c in pairs)
        expected += [(q, n, c, -s) for n, (s, c) in enumerate(scores[:3], 1)]
    assert_same_rows(found, expected)
