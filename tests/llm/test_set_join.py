"""The exact join of shingle sets against all pairs."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from attrlens.llm import set_join
from tests.llm.conftest import SCHEMA, prose


def _set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _by_hand(rows):
    """Number of shingles and least id of each row's component."""
    sets = [_set(r["text"]) for r in rows]
    leader = list(range(len(rows)))

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
            leader[top(i)] = top(j)
    ids = {}
    for i, r in enumerate(rows):
        if r["doc_id"] is not None:
            ids[top(i)] = min(ids.get(top(i), r["doc_id"]), r["doc_id"])
    return sorted((str(r["doc_id"]), len(s), ids.get(top(i))) for i, (r, s) in enumerate(zip(rows, sets)))


def _edited(text, edits, draw):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def test_components_are_those_of_all_pairs(spark, odd_docs, monkeypatch):
    draw, rows = random.Random(5), []
    passage = prose(900, 30)
    for group in range(60):
        original = prose(1000 + group, draw.choice((6, 9, 10, 14, 24, 40, 90, 300)))
        for _ in range(draw.randrange(1, 12)):
            text = _edited(original, draw.randrange(max(2, len(original.split()) // 25)), draw)
            rows.append(text if draw.random() < 0.7 else f"{text} {passage}")
    # Short texts that differ by a word at an end, chains of them, and one group with many edits.
    long = prose(77, 60).split()
    rows += [" ".join(long[i : i + n]) for n in (8, 13, 14, 20) for i in range(20)]
    rows += [_edited(prose(78, 150), draw.randrange(8), draw) for _ in range(80)]
    docs = spark.createDataFrame([(100 + i, t, "en", "s1", 1) for i, t in enumerate(rows)], SCHEMA).union(odd_docs).withColumn("place", F.lit(1))
    want = _by_hand(docs.collect())
    assert 150 < len({c for *_, c in want}) < len(want) - 150
    for border, all_rare in ((None, False), (0, False), (12, False), (64, False), (0, True), (64, True)):
        if border is not None:
            monkeypatch.setattr(set_join, "_largest_small", lambda *_, b=border: b)
        if all_rare:
            monkeypatch.setattr(set_join, "_common_shingles", lambda _: np.zeros(set_join.SLOTS, np.uint8))
        got = set_join.alike_components(docs).collect()
        assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == want


def test_only_texts_that_can_be_alike_are_fetched(spark, monkeypatch):
    """Two thirds of a text's shingles are in another one too; two texts have a near copy each."""
    texts = [f"{prose(i // 2, 204)} {prose(500 + i, 100)}" for i in range(20)]
    texts += [f"{text} end" for text in texts[:2]]
    docs = spark.createDataFrame([(i, t, "en", "s1", 1) for i, t in enumerate(texts)], SCHEMA)
    rows, stage = {}, set_join.stage

    def counted(df, label):
        written = stage(df, label)
        rows[label] = rows.get(label, 0) + written.count()
        return written

    monkeypatch.setattr(set_join, "stage", counted)
    monkeypatch.setattr(set_join, "_common_shingles", lambda _: np.zeros(set_join.SLOTS, np.uint8))
    got = {r["doc_id"]: r["component_id"] for r in set_join.alike_components(docs).collect()}
    assert got == {**{i: i for i in range(20)}, 20: 0, 21: 1}
    assert rows["compared-texts"] == 4


def test_lists_have_all_sets_of_a_key_and_their_earliest(spark):
    sets = spark.createDataFrame([(i, 10, [i, i + 1, 100, 101], 2) for i in range(9)], "node long, size int, first array<long>, n_rare int")
    got = {(r["key"], r["node"], r["lead"]["node"]) for r in set_join._lists(sets, 0, 80).collect()}
    assert got == {(key, node, key) for key in range(1, 9) for node in (key - 1, key)} | {(100, node, 0) for node in range(9)}


def test_no_texts(no_docs):
    assert set_join.alike_components(no_docs).count() == 0
