"""Near duplicates and repeated passages against brute force."""

import re
import time
from pathlib import Path

import pytest
from corpus_pipeline import drop_near_duplicates, drop_repeated_passages
from quarterflow.llm.components import connected_components
from quarterflow.llm.near_duplicates import near_duplicates
from quarterflow.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, empty, texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(size: int) -> dict[int, int]:
    sets = {}
    for i, t in texts().items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((part[i], part[j]))[::-1]
                part = {k: new if p == old else p for k, p in part.items()}
    return part


def test_near_duplicates_match_all_pairs(spark):
    rows = near_duplicates(documents(spark), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == groups(4)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in rows)
    assert len(rows) == len(texts()) + 2


@pytest.mark.parametrize("partitions", [1, 50])
def test_links_in_a_crowd_of_partly_alike_texts(spark, partitions):
    # made-up texts that share 36 of 90 words with all others, and every tenth one a changed copy of the one before
    common = [f"c{i}" for i in range(36)]
    rows = []
    for i in range(3000):
        own = [f"w{i - (i % 10 == 9)}x{k}" for k in range(54)]
        own[:8] = [f"w{i}y{k}" for k in range(8)]
        rows.append((i, " ".join(common + own)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = near_duplicates(table, shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - (i % 10 == 9) for i in range(3000)}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {50: 50, 60: 50, 70: 70}


def test_components_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[str]:
        return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*")}

    before = files()
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long"))
    until = time.time() + 10  # Spark removes them in the background
    while (left := files() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left


def test_passages_stay_in_their_first_document_only(spark):
    seen: set[tuple] = set()
    want = {}
    for i, t in sorted(texts().items()):
        w = WORD.findall(t or "")
        windows = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        gone = {k for j, x in enumerate(windows) if x in seen for k in range(j, j + 50)}
        seen |= set(windows)
        want[i] = len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]
    rows = remove_repeated_passages(documents(spark)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows if r.doc_id is not None} == want
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]
    assert len(rows) == len(texts()) + 2


def test_different_texts_under_one_id_all_stay(spark):
    a, b, c = (" ".join(words(seed, 80)) for seed in (901, 902, 903))
    rows = [(1, a, 80, "x"), (1, b, 80, "y"), (1, b, 80, "y"), (2, c, 80, "z"), (3, c, 80, "w"), (None, a, 80, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, source string")
    want = {(1, a, "x"), (1, b, "y"), (2, c, "z"), (None, a, "n")}
    for stage in (drop_near_duplicates, drop_repeated_passages):
        docs = stage(spark, docs, "")
        found = [(r.doc_id, r.text, r.source) for r in docs.collect()]
        assert len(found) == len(want) and set(found) == want


def test_empty_tables(spark):
    assert near_duplicates(empty(spark)).count() == 0
    assert remove_repeated_passages(empty(spark)).count() == 0


@pytest.mark.parametrize("stage", [drop_near_duplicates, drop_repeated_passages])
def test_stages_keep_columns_of_any_name(spark, stage):
    plain = documents(spark)
    named = plain.selectExpr("*", "concat('k', doc_id) AS key", "rank AS sharing", "lang AS key_")
    kept = stage(spark, named, "")
    assert kept.columns == named.columns
    rows = kept.collect()
    assert all(r.key == (None if r.doc_id is None else f"k{r.doc_id}") and r.sharing == r["rank"] for r in rows)
    assert len(rows) == stage(spark, plain, "").count()
