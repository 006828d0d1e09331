"""Hidden Markov language model over documents: distributed Baum-Welch and exact likelihoods.

A vocabulary grows with the corpus, so no task holds it.  Frequent words are
symbols of their own; every other word belongs to one of a few tail symbols by
its ending.  States emit symbols while the model is fitted, hence what is sent
to tasks has a fixed size.  At last every tail word gets its own share of its
symbol in each state, from a table of expected counts that is joined with the
texts.  So the probability of a text is that of its very words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm.common import id_crc32, stage, table
from attrlens.llm.shingles import slices
from attrlens.session import ship_package

STATES = 8
# Words with a symbol of their own, and the symbols that all others share.
FREQUENT_WORDS, TAIL_SYMBOLS = 60_000, 256
# Training reads texts in windows of this many tokens.
WINDOW = 256
# Passes over all training texts, after as many warm-up passes over a few windows to leave the random start.
PASSES, WARM_UP_PASSES, WARM_UP_WINDOWS = 2, 15, 8_000  # about so many
SMOOTHING = 0.1
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 18
FOLDS, HELD_OUT_FOLD = 10, 0
SEED = 97


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between blanks, A-Z in lower case, of all texts; and each word's text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    # Blanks at either end of a text leave an empty word.
    kept = pc.greater(pc.binary_length(words), 0)
    return words.filter(kept).cast(pa.binary()), text[kept.to_numpy(zero_copy_only=False)]


def _joined_bytes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary for each run of ``values``, of so many values."""
    ends = np.concatenate([[0], np.cumsum(sizes * values.itemsize)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _tail_symbol(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % TAIL_SYMBOLS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array([_tail_symbol(w) for w in counts], pa.int32()),
                                pa.array(counts.values(), pa.int64())], names=["word", "symbol", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            found = _words(texts)[0].value_counts()
            for word, n in zip(found.field("values").to_numpy(zero_copy_only=False), found.field("counts").to_numpy().tolist()):
                counts[word] += n
            if len(counts) > COUNTED_AT_ONCE:
                yield handed_on()
                counts.clear()
    yield handed_on()


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Words above the least count, to about a sixteenth of a power of two, that FREQUENT_WORDS at most reach.

    The limit is read off a short table of how many words have which count,
    so tasks return only words that are wanted.
    """
    step = F.floor(F.log2("n") * 16)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    within = [s["step"] for s, total in zip(steps, np.cumsum([s["count"] for s in steps])) if total <= FREQUENT_WORDS]
    return counts.where(step >= within[-1] if within else F.lit(False))


@dataclass
class Model:
    """Start, change and emission probabilities; ``later`` starts windows inside a text."""

    start: np.ndarray
    later: np.ndarray
    change: np.ndarray
    emit: np.ndarray  # symbol x state

    @classmethod
    def random(cls, shares: np.ndarray, states: int, seed: int) -> Model:
        draw = np.random.default_rng(seed)
        change = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        emit = shares[:, None] * draw.uniform(0.5, 1.5, (len(shares), states))
        even = np.full(states, 1 / states)
        return cls(even, even, change, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray, states: int) -> Model:
        """``counts`` is the matrix that ``expected_counts`` returns, summed over all texts."""
        moves, emitted = counts[: states + 2] + 0.01, counts[states + 2 :]
        emit = emitted + SMOOTHING * len(shares) * shares[:, None] / states
        rows = moves / moves.sum(1, keepdims=True)
        return cls(rows[states], rows[states + 1], rows[:states], emit / emit.sum(0))


def _by_step(texts: list[np.ndarray]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Pads texts to a step x text matrix, longest first; with how many texts each step has, and the order."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    steps = np.zeros((sizes.max(initial=0), len(texts)), np.int32)
    for column, i in enumerate(order):
        steps[: sizes[i], column] = texts[i]
    return steps, np.searchsorted(-sizes[order], -np.arange(len(steps)), "left").tolist(), order


def expected_counts(model: Model, windows: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Expected moves between states, starts, window starts and emissions.

    ``first`` tells which windows begin a text.  Rows of the result: one per
    state left, one for starts, one for windows inside texts, one per symbol.
    """
    moves, shares = forward_backward(model, windows, first)
    symbols = np.concatenate([*windows, np.zeros(0, np.uint16)]).astype(np.int64)
    return np.concatenate([moves, np.stack([np.bincount(symbols, s, len(model.emit)) for s in shares.T], 1)])


def forward_backward(model: Model, windows: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected moves, starts and window starts, and the chance of each state at every token, by scaled forward-backward."""
    states = len(model.start)
    steps, alive, order = _by_step(windows)
    emit, change = model.emit.astype(np.float32), model.change.astype(np.float32)
    forward = np.zeros((*steps.shape, states), np.float32)
    scale = np.ones(steps.shape, np.float32)
    at = np.where(first[order][:, None], model.start, model.later).astype(np.float32)
    for t, n in enumerate(alive):
        at = (at[:n] if t == 0 else at[:n] @ change) * emit[steps[t, :n]]
        scale[t, :n] = at.sum(1)
        at = at / scale[t, :n, None]
        forward[t, :n] = at
    counts = np.zeros((states + 2, states))
    ahead = np.ones((steps.shape[1], states), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        here = forward[t, :n] * ahead[:n]
        if t:
            reached = emit[steps[t, :n]] * ahead[:n] / scale[t, :n, None]
            counts[:states] += change * (forward[t - 1, :n].T @ reached)
            ahead[:n] = reached @ change.T
        else:
            begins = first[order]
            counts[states] = here[begins].sum(0)
            counts[states + 1] = here[~begins].sum(0)
        forward[t, :n] = here
    sizes = np.array([len(w) for w in windows], np.int64)
    column = np.repeat(np.argsort(order), sizes)
    return counts, forward[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes), column]


def log10_likelihood(model: Model, texts: list[np.ndarray], factors: np.ndarray | None = None, factor: np.ndarray | None = None) -> np.ndarray:
    """Exact log10 probability of each whole text's symbols, by the scaled forward recursion.

    Row ``factor[i]`` of ``factors`` multiplies what each state emits at token i of all texts.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    joined = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int32)
    next_ = (np.cumsum(sizes) - sizes)[order]
    total, at = np.zeros(len(texts)), np.tile(model.start, (len(texts), 1))
    for t, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")):
        next_ = next_[:n]
        at = (at[:n] if t == 0 else at[:n] @ model.change) * model.emit[joined[next_]]
        if factors is not None:
            at = at * factors[factor[next_]]
        scale = at.sum(1)
        total[:n] += np.log10(scale)
        at = at / scale[:, None]
        next_ = next_ + 1
    out = np.empty(len(texts))
    out[order] = total
    return out


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), np.uint16) for b in column]


def _windows(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    cut = [t[i : i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)]
    return cut, np.array([i == 0 for t in texts for i in range(0, len(t), WINDOW)], bool)


def _pass_over(texts: DataFrame, model: Model) -> np.ndarray:
    """Baum-Welch counts of all texts, summed over their tasks.

    The sum has as many rows as the model, whatever the number of texts.
    """
    states, size = len(model.start), len(model.emit)
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((states + 2 + size, states))
        for batch in batches:
            for i in range(0, len(batch), 1024):
                windows, first = _windows(_symbols(batch.column(0).slice(i, 1024)))
                for j in range(0, len(windows), 2048):
                    total += expected_counts(sent.value, windows[j : j + 2048], first[j : j + 2048])
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(used), *(pa.array(total[used, k]) for k in range(states))],
                              names=["row", *(f"s{k}" for k in range(states))])

    columns = [f"s{k}" for k in range(states)]
    partial = texts.select("symbols").mapInArrow(count, ", ".join(["row long", *(f"{c} double" for c in columns)]))
    rows = partial.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    total = np.zeros((states + 2 + size, states))
    total[rows["row"].to_numpy(np.int64)] = rows[columns].to_numpy()
    return total


def _packed(counts: np.ndarray) -> np.ndarray:
    """Each row's shares of at most 8 states in one 64-bit integer, a byte for each state in 255ths."""
    shares = np.zeros((len(counts), 8), np.uint8)
    shares[:, : counts.shape[1]] = np.rint(255 * counts / np.maximum(counts.sum(1, keepdims=True), 1e-30))
    return shares.view("<i8").ravel()


def _unpacked(packed: np.ndarray, states: int) -> np.ndarray:
    """What ``_packed`` wrote, adding up to one in each row."""
    shares = packed.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :states].astype(np.float64)
    return shares / np.maximum(shares.sum(1, keepdims=True), 1)


def _state_bytes(packed: str, states: int) -> list[Column]:
    return [F.shiftright(packed, 8 * k).bitwiseAND(F.lit(255)) for k in range(states)]


def _tail_words(texts: DataFrame, model: Model, end: int) -> DataFrame:
    """Every tail word of the texts: its hash, symbol, count and packed chances of the states that it was seen in."""
    states = len(model.start)
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, len(b), 1024)):
            joined = _symbols(batch.column("symbols"))
            windows, first = _windows(joined)
            chances = [np.zeros((0, states), np.float32)]
            for j in range(0, len(windows), 2048):
                some = windows[j : j + 2048]
                chances.append(forward_backward(sent.value, some, first[j : j + 2048])[1][_is_tail(np.concatenate(some), end)])
            symbols = np.concatenate([*joined, np.zeros(0, np.uint16)])
            words, seen, place = np.unique(batch.column("rare").flatten().to_numpy(), return_index=True, return_inverse=True)
            slots = _places(batch.column("slots"), pc.list_value_length(batch.column("rare")).to_numpy())
            symbol = np.zeros(len(words), np.int32)
            symbol[place[slots]] = symbols[_is_tail(symbols, end)] - (end - TAIL_SYMBOLS)
            sums = np.stack([np.bincount(place[slots], s, len(words)) for s in np.concatenate(chances).T], 1)
            yield pa.record_batch([pa.array(words, pa.int64()), pa.array(symbol), pa.array(np.bincount(place[slots], minlength=len(words))),
                                   pa.array(_packed(sums))], names=["word", "symbol", "n", "states"])

    partial = texts.select("symbols", "slots", "rare").mapInArrow(count, "word long, symbol int, n long, states long")
    # Few words repeat within a task, so their short rows are dealt out before they are added up.
    sums = [F.sum(F.col("n") * b).alias(f"s{k}") for k, b in enumerate(_state_bytes("states", states))]
    added = partial.repartition("word").groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("n").alias("n"), *sums)
    total = reduce(add, (F.col(f"s{k}") for k in range(states)))
    shares = [F.shiftleft(F.round(255 * F.col(f"s{k}") / total).cast("long"), 8 * k) for k in range(states)]
    return added.select("word", "symbol", "n", reduce(Column.bitwiseOR, shares).alias("states"))


def _is_tail(symbols: np.ndarray, end: int) -> np.ndarray:
    return (symbols >= end - TAIL_SYMBOLS) & (symbols < end)


def _places(slots: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Where each tail token's word is in the joined lists of the texts' distinct tail words."""
    each = [np.frombuffer(s.as_buffer(), np.int32) for s in slots]
    return np.concatenate([*each, np.zeros(0, np.int32)]) + np.repeat(np.cumsum(sizes) - sizes, [len(s) for s in each])


def train(texts: DataFrame, shares: np.ndarray, states: int = STATES, passes: int = PASSES, seed: int = SEED) -> Model:
    """Fits the model to the symbols of ``texts``; ``shares`` has every symbol's share of all tokens.

    A bounded sample of windows, from texts of any length, only leaves the
    random start.  Then each pass takes Baum-Welch counts of every text, in
    windows of WINDOW tokens.
    """
    model = Model.random(shares, states, seed)
    in_text = F.ceil(F.octet_length("symbols") / (2 * WINDOW)).cast("int")
    n_windows = texts.agg(F.sum(in_text)).first()[0]
    if not n_windows:
        return model
    drawn = F.filter(F.sequence(F.lit(0), in_text - 1), lambda i: F.pmod(F.xxhash64("row", i), F.lit(1 << 30)) < int(
        WARM_UP_WINDOWS / n_windows * (1 << 30)))
    cut = F.transform(drawn, lambda i: F.struct((i == 0).alias("first"), F.substring("symbols", i * (2 * WINDOW) + 1, F.lit(2 * WINDOW)).alias("symbols")))
    sample = texts.select(F.inline(cut)).collect()
    windows, first = [np.frombuffer(r["symbols"], np.uint16) for r in sample], np.array([r["first"] for r in sample], bool)
    for _ in range(WARM_UP_PASSES if windows else 0):
        model = Model.from_counts(expected_counts(model, windows, first), shares, states)
    for _ in range(passes):
        model = Model.from_counts(_pass_over(texts, model), shares, states)
    return model


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Log10 probability of every text under a hidden Markov model of the texts that aren't held out.

    Returns the key, held_out, n_tokens (words and one end), n_known (tokens
    that training texts have), train_tokens, ``base_score`` by single token
    counts with SMOOTHING added to each, and ``score`` by the model.

    Words stand between blanks, with A-Z in lower case.  Null and empty texts
    are an end alone.  Repeated keys stay separate rows.  Without training
    texts every token is unknown, and both scores are those of an empty count.
    Very long texts are scored whole.  ``states`` is 8 at most.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = source.where(~F.col("held_out"))
    counts = stage(training.select("text").mapInArrow(_count_words, "word binary, symbol int, n long").groupBy(
        "word", "symbol").agg(F.sum("n").alias("n")), "word-counts")
    n_texts = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_train, n_distinct = words + n_texts, distinct + (n_texts > 0)

    # Symbols: frequent words, tails, the end.
    frequent = sorted(_most_frequent(counts).collect(), key=lambda r: (-r["n"], r["word"]))
    symbol_of = {bytes(r["word"]): i for i, r in enumerate(frequent)}
    end = len(frequent) + TAIL_SYMBOLS
    tails = np.zeros((TAIL_SYMBOLS, 2))
    for symbol, n, kinds in counts.groupBy("symbol").agg(F.sum("n"), F.count(F.lit(1))).collect():
        tails[symbol] = n, kinds
    for r in frequent:
        tails[r["symbol"]] -= r["n"], 1
    by_symbol = np.concatenate([[r["n"] for r in frequent], tails[:, 0], [n_texts]])
    shares = (by_symbol + SMOOTHING) / (by_symbol + SMOOTHING).sum()
    # A tail word's share of its symbol; one more word stands for all unknown ones.
    tail_total = np.log10(tails[:, 0] + SMOOTHING * (tails[:, 1] + 1))
    base = np.log10(by_symbol + SMOOTHING)
    shared = spark.sparkContext.broadcast(symbol_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequent_words = shared.value, len(shared.value)
        # In short runs, since words take many times the memory of their text.
        for batch in (b.slice(first, len(some)) for b in batches for first, some in slices(b.column("text"))):
            words, text = _words(batch.column("text"))
            words, per_text = words.dictionary_encode(), lambda some, weights=None: np.bincount(some, weights, len(batch))
            distinct, index = words.dictionary, words.indices.to_numpy()
            symbol_of_word = np.array([known.get(w, -1) for w in distinct.to_numpy(zero_copy_only=False)], np.int64)
            is_rare = symbol_of_word < 0
            symbol_of_word[is_rare] = [frequent_words + _tail_symbol(w) for w in distinct.filter(pa.array(is_rare)).to_numpy(zero_copy_only=False)]
            coded, tail = symbol_of_word[index], is_rare[index]
            n_tokens = per_text(text) + 1
            symbols = np.full(n_tokens.sum(), end, np.uint16)
            symbols[np.arange(len(coded)) + text] = coded
            # Each text's distinct rare words, and which of them each of its rare tokens is.
            kinds = max(len(distinct), 1)
            pairs, place = np.unique(text[tail] * kinds + index[tail], return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(per_text(pairs // kinds))])
            yield pa.record_batch([
                batch.column("key"), batch.column("held_out"), pa.array(n_tokens), _joined_bytes(symbols, n_tokens),
                pa.array(per_text(text[~tail], base[coded[~tail]]) + base[end]),
                pa.array(per_text(text[tail], tail_total[coded[tail] - frequent_words])),
                pa.array(per_text(text[~tail]) + int(n_texts > 0)),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), distinct.take(pa.array(pairs % kinds))),
                _joined_bytes((place - starts[text[tail]]).astype(np.int32), per_text(text[tail])),
            ], names=["key", "held_out", "n_tokens", "symbols", "own_base", "tail_total", "own_known", "rare", "slots"])

    key_type = docs.schema[key].dataType.simpleString()
    coded = source.mapInArrow(encode, f"key {key_type}, held_out boolean, n_tokens long, symbols binary, own_base double, "
                                      "tail_total double, own_known long, rare array<binary>, slots binary")
    # From here on a rare word is its hash.
    coded = stage(coded.withColumns({"row": F.monotonically_increasing_id(), "rare": F.transform("rare", lambda w: F.xxhash64(w))}), "coded-texts")

    training = coded.where(~F.col("held_out"))
    model = train(training.select("row", "symbols"), shares, states, passes)
    tail_words = stage(_tail_words(training, model, end), "tail-words")
    # How many tokens of each tail symbol every state has, as a share.
    held = np.zeros((TAIL_SYMBOLS, states))
    in_states = _state_bytes("states", states)
    for symbol, *sums in tail_words.groupBy("symbol").agg(*(F.sum(F.col("n") * b / reduce(add, in_states)) for b in in_states)).collect():
        held[symbol] = sums
    held = np.maximum(held / np.maximum(held.sum(1, keepdims=True), 1e-30), 1e-30)
    sent = spark.sparkContext.broadcast((model, held))

    # Each text's rare words that training texts have.  None of these is frequent enough to crowd a task.
    asked = coded.select("row", F.posexplode("rare").alias("slot", "word"))
    found = asked.join(tail_words.select("word", "n", "states"), "word").groupBy("row").agg(
        F.collect_list(F.struct("slot", "n", "states")).alias("found"))

    @F.arrow_udf("path double, rare_base double, rare_known long")
    def likelihood(column: pa.Array, slots: pa.Array, sizes: pa.Array, found: pa.Array) -> pa.Array:
        """By the model, with each rare word's factor: its share of the symbol in a state, over its share in all states."""
        model, held = sent.value
        texts, sizes = _symbols(column), sizes.to_numpy().astype(np.int64)
        joined = np.concatenate([*texts, np.zeros(0, np.uint16)])
        tail, place = _is_tail(joined, end), _places(slots, sizes)
        symbol, n, factors = np.zeros(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.int64), np.ones((1 + sizes.sum(), states))
        symbol[place] = joined[tail] - (end - TAIL_SYMBOLS)
        slot, seen, packed = (found.flatten().field(c).to_numpy() for c in ("slot", "n", "states"))
        at = slot + np.repeat(np.cumsum(sizes) - sizes, pc.fill_null(pc.list_value_length(found), 0).to_numpy())
        n[at] = seen
        # The first row is for tokens that aren't rare.
        factors[1 + at] = (seen[:, None] * _unpacked(packed, states) / held[symbol[at]] + SMOOTHING) / (seen[:, None] + SMOOTHING)
        factor = np.zeros(len(joined), np.int64)
        factor[tail] = 1 + place
        text = np.repeat(np.arange(len(texts)), pc.binary_length(slots).to_numpy() // 4)
        return pa.StructArray.from_arrays([
            pa.array(log10_likelihood(model, texts, factors, factor)),
            pa.array(np.bincount(text, np.log10(n[place] + SMOOTHING), len(texts))),
            pa.array(np.bincount(text, n[place] > 0, len(texts)).astype(np.int64)),
        ], names=["path", "rare_base", "rare_known"])

    each = float(np.log10(n_train + SMOOTHING * (n_distinct + 1)))
    texts = coded.withColumn("n_rare", F.size("rare")).drop("rare")
    scored = texts.join(found, "row", "left").withColumn("by", likelihood("symbols", "slots", "n_rare", "found"))
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("own_known") + F.col("by.rare_known")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("own_base") + F.col("by.rare_base") - F.col("n_tokens") * each).alias("base_score"),
        (F.col("by.path") + F.col("by.rare_base") - F.col("tail_total")).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by a checksum of the id, is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, id_crc32(F.col("doc_id")) % FOLDS == HELD_OUT_FOLD)
