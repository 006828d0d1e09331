"""Ranked search against a plain count of terms."""

import math
import re
from collections import Counter

from attrlens.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _by_hand(docs, items, top=10):
    """Scores every document for every item."""
    counts = [(r["doc_id"], Counter(_terms(r["text"]))) for r in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in having.items()}
    asked = {}
    for r in items:
        asked.setdefault(r["item_id"], set()).update(_terms(r["text"]))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if c[t])
            if score > 0:
                scored.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return Counter(out)


def test_search_finds_what_a_plain_count_finds(spark, odd_docs, no_docs, monkeypatch):
    docs = odd_docs.collect()
    pieces = [(i, " ".join((r["text"] or "").split()[3:15])) for i, r in enumerate(docs)]
    pieces += [(100, "The THE the don't; 12,5 漢字"), (101, None), (102, ""), (103, "unheardof"), (0, "tare mo"), (None, "word tamo"), (104, "ta " * 500)]
    items = spark.createDataFrame(pieces, "item_id long, text string")
    want = _by_hand(docs, items.collect())
    got = lambda: Counter(tuple(r) for r in lexical_search.search(odd_docs, items).collect())
    assert got() == want and len({item for item, *_ in want}) > 40
    # The same in several turns, and with few scores at once.
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 100)
    assert got() == want
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(odd_docs, items.limit(0)).count() == 0


def test_scores_are_the_same_in_small_portions(odd_docs, spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    docs = odd_docs.where("doc_id < 46").collect()
    rows = sorted({(t, i) for i, r in enumerate(docs) for t in _terms(r["text"])[:9]})
    postings = lexical_search.Postings.of(rows, len(docs))
    weights, batch = np.full(len(postings.terms), 700), pa.record_batch(
        [pa.array([r["doc_id"] for r in docs]), pa.array([r["text"] for r in docs])], names=["key", "text"])
    score = lambda: next(lexical_search._score(iter([batch]), postings, weights, 40, 30_000, len(docs), 3)).to_pylist()
    want = score()
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 7)
    assert score() == want and len(want) > 60
