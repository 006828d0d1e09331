"""Classifier, language model, token files, tiling and near duplicates, against brute force and odd rows."""

import math
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attrlens.llm import compression, decontam, hidden_markov, huffman, near_duplicates, token_files
from tests.llm.conftest import prose


def test_quality_is_learnt_from_other_rows(spark, no_docs):
    # Bad texts are made-up junk: words in capitals with marks.
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1)], "doc_id long, quality int")
    got = compression.score_quality(docs, labels).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in held) / len(held) > 0.95
    assert {r["score"] for r in compression.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert compression.score_quality(no_docs, labels).count() == 0


def test_the_size_difference_carries_the_score(spark):
    # Bad texts are made up of syllables in another order than good ones.
    good, bad = ([" ".join(prose(i, 60)[::step].split()).encode() for i in range(start, start + 200)] for start, step in ((0, 1), (500, -1)))
    features = compression._features(good[100:] + bad[100:], compression._compressors(*(b"\n".join(t[:100]) for t in (good, bad))))
    assert ((features[:, 0] > 0) == np.repeat([True, False], 100)).mean() > 0.95


def _all_paths(model, symbols):
    states = range(len(model.start))
    total = 0.0
    for path in product(states, repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.change[a, b] * model.emit[s, b]
        total += p
    return total


def test_forward_recursion_sums_all_paths():
    model = hidden_markov.Model.random(np.array([0.5, 0.3, 0.2]), 3, 1)
    texts = [np.array([0, 1, 2, 2, 1]), np.array([2]), np.array([1, 0])]
    assert np.allclose(10 ** hidden_markov.log10_likelihood(model, texts), [_all_paths(model, t) for t in texts])


def test_baum_welch_raises_the_likelihood():
    draw = np.random.default_rng(2)
    texts = [np.repeat(draw.permutation(2), 20) * 2 + draw.integers(0, 2, 40) for _ in range(50)]
    shares = np.full(4, 0.25)
    model, before = hidden_markov.Model.random(shares, 2, 3), -np.inf
    for _ in range(8):
        counts = hidden_markov.expected_counts(model, texts, np.ones(len(texts), bool))
        assert math.isclose(counts[4:].sum(), 2_000, rel_tol=1e-4) and math.isclose(counts[:2].sum(), 1_950, rel_tol=1e-4)
        model = hidden_markov.Model.from_counts(counts, shares, 2)
        after = hidden_markov.log10_likelihood(model, texts).sum()
        assert after > before - 0.1
        before = after
    assert before > 50 * 40 * math.log10(0.25) * 0.7


def test_long_texts_train_the_model(spark):
    draw = np.random.default_rng(4)
    texts = [np.repeat(draw.permutation(np.arange(200) % 2), 30) * 2 + draw.integers(0, 2, 6_000) for _ in range(8)]
    shares = np.full(4, 0.25)
    rows = spark.createDataFrame([(i, bytearray(t.astype(np.uint16).tobytes())) for i, t in enumerate(texts)], "row long, symbols binary")
    likelihood = lambda model: hidden_markov.log10_likelihood(model, texts).sum()
    assert likelihood(hidden_markov.train(rows, shares, 2)) > 0.7 * likelihood(hidden_markov.Model.random(shares, 2, hidden_markov.SEED))


def test_rare_words_have_states_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 40)
    draw = random.Random(5)
    # Made-up texts of two subjects, each with frequent and rare words of its own.
    text = lambda s: " ".join(f"{s}{draw.randrange(15)}" if draw.random() < 0.7 else f"{s}rare{draw.randrange(150)}" for _ in range(60))
    rows = [(i, text("ab"[i % 2])) for i in range(600)]
    mixed = [(1_000 + i, " ".join(w if "rare" not in w else "ba"[w[0] == "b"] + w[1:] for w in t.split())) for i, t in rows[:50]]
    docs = spark.createDataFrame(rows + mixed, "doc_id long, text string")
    got = {r["doc_id"]: r for r in hidden_markov.score_texts(docs, (F.col("doc_id") >= 1_000) | (F.col("doc_id") < 50), states=2).collect()}
    gap = [got[i]["score"] - got[1_000 + i]["score"] - got[i]["base_score"] + got[1_000 + i]["base_score"] for i in range(50)]
    assert min(gap) > 1


def test_texts_get_both_scores(spark, odd_docs, no_docs):
    got = hidden_markov.score_texts(odd_docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)), states=3, passes=1).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    rows = [(r["doc_id"], tokens(r["text"])) for r in odd_docs.collect()]
    counts = Counter(w for i, ws in rows if i is None or i % 5 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    want = Counter((i, len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws), 3))
                   for i, ws in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)
    assert hidden_markov.score_texts(no_docs, F.lit(False)).count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1, 1, 1], [2**i for i in range(30)], [0, 3, 0, 9, 1, 1, 40]])
def test_codes_round_trip(counts):
    lengths = huffman.code_lengths(np.array(counts))
    assert lengths.max() <= huffman.MAX_BITS and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    ids = np.array(random.Random(1).choices(np.flatnonzero(counts).tolist(), k=1_500), np.int32)
    starts = np.array([0, 1, 1, 700, 1_500])
    payload, byte_starts, bits = huffman.encode(ids, starts, lengths, huffman.canonical_codes(lengths))
    runs = [(a, min(a + 256, e)) for s, e in zip(starts, starts[1:]) for a in range(s, e, 256)]
    sizes = np.array([e - a for a, e in runs])
    assert (huffman.decode(payload, bits[[a for a, _ in runs]], sizes, huffman.decoding_table(lengths)) == ids).all()
    assert byte_starts[-1] == len(payload)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_tokenizers_ids(spark, odd_docs, no_docs, tmp_path, monkeypatch, name):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    token_files.write_token_files(odd_docs, str(tmp_path / "odd"), definition)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "odd")).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_str(definition)
    want = Counter((r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2) for r in odd_docs.collect())
    assert Counter((r["key"], *r["ids"]) for r in got) == want
    assert [r["key"] for r in got] == sorted((r["key"] for r in got), key=lambda k: (k is not None, k or 0))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:]))
    token_files.write_token_files(no_docs, str(tmp_path / "none"), definition)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_words_of_letters_are_encoded_without_borders(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.WordEncoder(definition)
    bordered, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda words: bordered.extend(words) or ids_of(words))
    # Two words of the last text fall into letters and marks when they are normalized, so its words need borders.
    for text, borders in (("the wordless größe ΟΔΟΣ 東京 ends", 0), ("it's 42 e-mails", 3), ("\ufb1dab İstanbul née", 3)):
        bordered.clear()
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert encoder.encode(pa.array([text]))[0].tolist() == want
        assert len(bordered) == borders, text


def _places(doc, item):
    """Place and number of every run of five words of both texts."""
    numbers = {}
    return [np.array(column, np.int64) for words in (doc, item) for column in
            zip(*((i, numbers.setdefault(tuple(words[i : i + 5]), len(numbers))) for i in range(len(words) - 4)))]


def test_tiles_mark_the_longest_matches_first():
    item = list("abcdefghijklmnop")
    doc = item[8:] + ["."] + item[:8] + ["."] + item[:6]
    assert sorted(decontam.tiles(*_places(doc, item))) == [(0, 8, 8), (9, 0, 8)]


@pytest.mark.parametrize("pairs", (1, 50, 1 << 20))
def test_matches_are_all_runs_that_cannot_grow(monkeypatch, pairs):
    monkeypatch.setattr(decontam, "PAIRS", pairs)
    draw = random.Random(pairs)
    for _ in range(20):
        doc, item = ([draw.choice("ab") for _ in range(draw.randint(5, 60))] for _ in range(2))
        want = set()
        for d in range(len(doc)):
            for i in range(len(item)):
                n = next((k for k in range(60) if d + k >= len(doc) or i + k >= len(item) or doc[d + k] != item[i + k]), 60)
                if n >= 5 and not (d and i and doc[d - 1] == item[i - 1]):
                    want.add((-n, d, i))
        got = list(decontam._matches(*_places(doc, item), 5))
        assert len(got) == len(want) and set(got) == want


def test_repetitive_texts_are_tiled_in_parts(spark):
    docs = spark.createDataFrame([(1, "so " * 100_000), (2, "so " * 50 + "no " * 50), (None, "no")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "so " * 100), (None, "no " * 40)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontam.find_passages(docs, benchmark).collect()}
    assert got == {(1, 0): 1, (2, None): 1}


def test_passages_are_found_in_any_order(spark, odd_docs, no_docs):
    item, other = prose(1_000, 30), prose(1_001, 30)
    parts = item.split()
    moved = " ".join(parts[15:]) + " and then " + " ".join(parts[:15]).upper()
    rows = [(100, f"{prose(7, 50)}\n{item}. {prose(8, 9)}"), (101, moved), (102, " ".join(parts[:15])), (103, None), (104, f"{item} {other}"), (105, "")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(0, item), (1, other), (2, None), (3, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontam.find_passages(docs, benchmark).collect()}
    assert got == {(100, 0): 1, (101, 0): 1, (104, 0): 1, (104, 1): 1}
    assert decontam.find_passages(no_docs, benchmark).count() == 0 and decontam.find_passages(docs, benchmark.limit(0)).count() == 0


def test_near_duplicates_are_the_components_of_alike_texts(spark, odd_docs, no_docs):
    draw, texts = random.Random(3), []
    for group in range(6):
        words = prose(2_000 + group, 150).split()
        texts += [" ".join(w if draw.random() > rate else f"edit{draw.random()}" for w in words) for rate in [0, *(draw.random() / 25 for _ in range(25))]]
    docs = odd_docs.select("doc_id", "text", F.lit(0).alias("class_id")).union(
        spark.createDataFrame([(1_000 + i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int"))
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == docs.count()
    sets = {}
    for r in got:
        words = (r["text"] or "").lower().split()
        sets[r["text"] or ""] = (frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset(), r["class_id"])
    name = {t: i for i, t in enumerate(sets)}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    changed = True
    while changed:
        changed = False
        for a, b in product(sets, repeat=2):
            if name[a] < name[b] and a.strip() and b.strip() and alike(sets[a][0], sets[b][0]):
                name[b], changed = name[a], True
    assert len(set(name.values())) == len({c for _, c in sets.values()})
    assert len({(name[t], c) for t, (_, c) in sets.items()}) == len(set(name.values()))
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_short_texts_that_are_alike_are_compared(spark):
    words = [prose(3_000 + i, 24).split() for i in range(300)]
    # Of 4 and 5 shingles, and of 16 and 20.
    pairs = [(" ".join(w[: n + 3]), " ".join(w[: n + 4])) for w, n in zip(words, [5] * 200)] + [(" ".join(w[:20]), " ".join(w)) for w in words[200:]]
    a, b = ([r for batch in near_duplicates._sketch(iter([pa.record_batch([pa.array(range(len(side))), pa.array(side)], names=["node", "text"])]))
             for r in batch.to_pylist()] for side in zip(*pairs))
    differing = [sum((x ^ y).bit_count() if x ^ y >= 0 else ((x ^ y) + (1 << 64)).bit_count() for x, y in zip(p["sketch"], q["sketch"])) for p, q in zip(a, b)]
    assert max(differing) <= near_duplicates.MAX_DIFFERING
    rows = [(p["sketch"], p["shingles"], q["sketch"], q["shingles"]) for p, q in zip(a, b)]
    frame = spark.createDataFrame(rows, "a_sketch array<long>, a_shingles array<long>, b_sketch array<long>, b_shingles array<long>")
    assert frame.where(near_duplicates._maybe_alike("a_", "b_", 0.8)).count() == len(rows)


def test_repetition_does_not_keep_alike_texts_apart():
    def bands(texts):
        batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["node", "text"])
        return [set(r["bands"]) for signed in near_duplicates._sign(iter([batch])) for r in signed.to_pylist()]

    once = [prose(4_000 + i, 100) for i in range(60)]
    # The same words, with their first fifth 500 times more.
    often = [" ".join([*t.split()[:20] * 500, t]) for t in once]
    assert near_duplicates.similarities(pa.array(once), pa.array(often)).min() > 0.8
    assert all(a & b for a, b in zip(bands(once), bands(often)))
    assert all(len(b) == near_duplicates.BANDS for b in bands(once))
