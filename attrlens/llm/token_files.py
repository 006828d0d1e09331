"""Tokenised texts as compact files: Huffman-coded ids in blocks, in key order."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrlens.llm import huffman
from attrlens.llm.common import stage, table
from attrlens.llm.shingles import slices
from attrlens.session import fresh_dir, ship_package

END_ID = 2
# A block ends with the text that brings it to this many ids.
BLOCK_IDS = 1 << 18
# Coded bytes that one file holds, about.
FILE_BYTES = 32 << 20
# Distinct words whose ids a worker remembers.
REMEMBERED = 1 << 19

_CODED = "file int, key long, n_tokens long, bits array<long>, payload binary"
_BLOCKS = ("file int, block int, before long, keys array<long>, n_tokens array<long>, offsets array<long>, payload binary")


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class WordEncoder:
    """Ids of many texts at once.

    If the tokenizer drops blanks and never joins characters across them, a
    text's ids are those of its words, and each distinct word is encoded once.
    Other tokenizers get whole texts.
    """

    # Stands between words that are encoded together; as a word it is one id, which no other word has.
    BORDER = "\x01"
    # Marks that end words.  Where the tokenizer parts them from letters anyway, "end" and "end." are one word to learn.
    MARKS = '.,;:!?)"#$%&*'

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_words = ids("a1 b\n c") == ids("a1") + ids("b") + ids("c")
        self.border = ids(self.BORDER)[0] if self.by_words and len(ids(self.BORDER)) == 1 else None
        parts = self.tokenizer.pre_tokenizer
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts_marks = self.by_words and parts is not None and all(
            m not in "".join(self.special) and len(parts.pre_tokenize_str(f"a{m}")) == 2 for m in self.MARKS)
        # Special tokens are matched before letters are lowered, so texts that would gain one keep their case.
        lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.lowers = self.by_words and lowers
        # Ids that end what the tokenizer takes for a word.  If all bytes can end one, every word has such an id.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = None
        if self.by_words and suffix and all(c + suffix in vocabulary for c in ByteLevel.alphabet()):
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.plain = self._plain()
        self.forget()

    def _plain(self):
        """A tokenizer with the same model that only splits at blanks, if words of a-z reach the model as they are."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        prepare, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if self.ends is None or parts is None or any(set(s) <= set(ascii_lowercase) for s in self.special):
            return self.tokenizer
        for word in (ascii_lowercase, *ascii_lowercase):
            if prepare is not None and prepare.normalize_str(word) != word or [w for w, _ in parts.pre_tokenize_str(word)] != [word]:
                return self.tokenizer
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = WhitespaceSplit()
        return plain

    def _fewer_words(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids but fewer distinct words."""
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, rf"(\pL)([{self.MARKS}]+)(\s|$)", r"\1 \2\3")
        if self.lowers:
            lower = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(lower, s)).as_py() for s in self.special):
                return lower
        return texts

    def forget(self) -> None:
        self.places = _Places()
        self.places[""] = 0  # what stands beside a blank at a text's end
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words, and how many each has."""
        joined = f" {self.BORDER} ".join([*texts, ""])
        if self.border is not None and joined.count(self.BORDER) == len(texts):
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
            borders = np.flatnonzero(ids == self.border)
            return np.delete(ids, borders), np.diff(borders, prepend=-1) - 1
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in coded for i in ids], np.int32), np.array([len(ids) for ids in coded])

    def _letter_ids(self, words: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """``_ids`` of words of letters, which need no border if each ends only once."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.ends[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._ids(words)

    def _learn(self, words: list[str]) -> None:
        letters = np.fromiter(map(str.isalpha, words), bool, len(words)) & (self.ends is not None)
        latin = letters & np.fromiter((w.isascii() and w.islower() for w in words), bool, len(words))
        starts, sizes, learnt, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int32), [self.ids], len(self.ids)
        for kind, ids_of in (
            (latin, lambda some: self._letter_ids(some, self.plain)),
            (letters & ~latin, lambda some: self._letter_ids(some, self.tokenizer)),
            (~letters, self._ids),
        ):
            places = np.flatnonzero(kind)
            for some in (places[i : i + 1024] for i in range(0, len(places), 1024)):
                ids, n = ids_of([words[i] for i in some])
                starts[some], sizes[some] = length + np.cumsum(n) - n, n
                learnt.append(ids)
                length += len(ids)
        self.ids, self.starts, self.sizes = np.concatenate(learnt), np.append(self.starts, starts), np.append(self.sizes, sizes)

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by ``end_id``, and where each text begins (and the end)."""
        if len(self.places) > REMEMBERED or not self.by_words:
            self.forget()
        filled = self._fewer_words(pc.fill_null(texts, ""))
        words = pc.ascii_split_whitespace(filled) if self.by_words else pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), filled)
        coded = words.flatten().dictionary_encode()
        at = np.fromiter(map(self.places.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(coded.dictionary))[coded.indices.to_numpy()]
        if len(self.places) > len(self.sizes):
            self._learn(list(islice(self.places, len(self.sizes), None)))
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ends = total[np.cumsum(pc.list_value_length(words).to_numpy())]
        n_ids = np.diff(ends, prepend=0)
        place = np.repeat(self.starts[at] - total[:-1], sizes)
        place += np.arange(total[-1])
        out = np.full(total[-1] + len(texts), end_id, np.int32)
        out[np.arange(total[-1]) + np.repeat(np.arange(len(texts)), n_ids)] = self.ids[place]
        return out, np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


@cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that it learns most words once."""
    return WordEncoder(definition)


def _tokenize(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Each text's ids, as 32-bit integers."""
    encoder = _encoder(definition)
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            ids, starts = encoder.encode(texts)
            coded = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<i4"))])
            yield pa.record_batch([batch.column("key").slice(first, len(texts)), coded.cast(pa.binary())], names=["key", "ids"])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of texts' ids, and where each text begins (and the end)."""
    starts = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 4
    return np.frombuffer(column.buffers()[2], "<i4")[starts[0] : starts[-1]], (starts - starts[0]).astype(np.int64)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _encoder.cache_clear()  # this worker has tokenized its texts
    counts = np.zeros(0, np.int64)
    for batch in batches:
        if len(batch):
            found = np.bincount(_joined(batch.column("ids"))[0], minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def _code_texts(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, last_keys: list[int]) -> Iterator[pa.RecordBatch]:
    """Each text's coded ids, with the bit offset of every CHECKPOINT-th id, and its file.

    ``last_keys`` has the last key of every file but the last.  Null keys belong to the first.
    """
    codes = huffman.canonical_codes(lengths)
    for batch in batches:
        for first, column in slices(batch.column("ids")):
            ids, starts = _joined(column)
            payload, byte_starts, bits = huffman.encode(ids, starts, lengths, codes)
            offsets = [bits[a:b:huffman.CHECKPOINT] - 8 * c for a, b, c in zip(starts[:-1], starts[1:], byte_starts)]
            keys = batch.column("key").slice(first, len(column))
            least = np.iinfo(np.int64).min
            file = np.searchsorted(np.array(last_keys, np.int64), pc.fill_null(keys, least).to_numpy(), "left")
            yield pa.record_batch([
                pa.array(file, pa.int32()), keys, pa.array(np.diff(starts)), pa.array(offsets, pa.list_(pa.int64())),
                pa.array([payload[a:b] for a, b in zip(byte_starts[:-1], byte_starts[1:])], pa.binary()),
            ], names=["file", "key", "n_tokens", "bits", "payload"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins coded texts, which arrive in key order, to blocks."""
    file, block, before = TaskContext.get().partitionId(), 0, 0
    keys, sizes, offsets, payload, length, n_ids = [], [], [], [], 0, 0

    def close() -> pa.RecordBatch:
        values = [[file], [block], [before], [keys], [sizes], [np.concatenate(offsets)], [b"".join(payload)]]
        types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        names = ["file", "block", "before", "keys", "n_tokens", "offsets", "payload"]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, types)], names=names)

    for batch in batches:
        for key, n, bits, coded in zip(*(batch.column(c) for c in ("key", "n_tokens", "bits", "payload"))):
            keys.append(key.as_py())
            sizes.append(n.as_py())
            offsets.append(bits.values.to_numpy() + 8 * length)
            payload.append(coded.as_py())
            length, n_ids = length + len(payload[-1]), n_ids + sizes[-1]
            if n_ids >= BLOCK_IDS:
                yield close()
                block, before = block + 1, before + n_ids
                keys, sizes, offsets, payload, length, n_ids = [], [], [], [], 0, 0
    if keys:
        yield close()


def write_token_files(docs: DataFrame, path: str, definition: str, key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of every text, with an end id, in ascending order of the integer key.

    ``definition`` is the tokenizer's JSON.  ``path/code`` gets the code
    lengths, which follow from the counts of all ids; ``path/blocks`` one row per
    block: its file's number, its own, the ids before it in the file, its keys,
    ids per text, the bit offset of every 256th id of a text, and the coded ids.
    A block decodes without any other.  Both are Parquet, so any store that
    Spark writes to will do, and a retried task leaves no half-written file.

    Null texts count as empty and keep their end id; null keys come first;
    repeated keys stay, in any order among themselves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    tokenized = stage(texts.mapInArrow(lambda b: _tokenize(b, shared.value), "key long, ids binary"), "ids")
    counted = tokenized.select("ids").mapInArrow(_count_ids, "id long, n long")
    # No more rows than the tokenizer has ids.
    counts = counted.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"].to_numpy(np.int64)] = counts["n"]
    lengths = huffman.code_lengths(by_id)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/code")

    files = max(1, math.ceil(int((by_id * lengths).sum()) / 8 / FILE_BYTES))
    # One key for each border between files.
    borders = [i / files for i in range(1, files)]
    last_keys = tokenized.agg(F.percentile_approx("key", borders, 100 * files)).first()[0] if borders else []
    coded = tokenized.mapInArrow(lambda b: _code_texts(b, lengths, last_keys or []), _CODED)
    coded.repartitionById(files, "file").drop("file").sortWithinPartitions("key").mapInArrow(_blocks, _BLOCKS).write.option(
        "compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """One row per text: key, ``start`` (ids of all texts before it), ``n_tokens`` and its ``ids``.

    With ``checksums``, ``ids_crc32`` of the ids as little-endian 32-bit integers stands in place of the ids.
    """
    ship_package(spark)
    lengths = np.frombuffer(spark.read.schema("lengths binary").parquet(f"{path}/code").first()[0], np.uint8)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per file, however many texts there are.
    sizes = blocks.groupBy("file").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))).collect()
    starts, total = {}, 0
    for file, n in sorted(sizes):
        starts[file], total = total, total + n

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(len(batch)):
                file, _, before, keys, n_tokens, offsets, payload = (c[row] for c in batch.columns)
                n = n_tokens.values.to_numpy()
                runs = -(-n // huffman.CHECKPOINT)
                run_sizes = np.full(runs.sum(), huffman.CHECKPOINT)
                run_sizes[np.cumsum(runs) - 1] = n - (runs - 1) * huffman.CHECKPOINT
                ids = huffman.decode(payload.as_py(), offsets.values.to_numpy(), run_sizes, decoder)
                ends = np.cumsum(n)
                if checksums:
                    stored = memoryview(ids.astype("<u4")).cast("B")
                    last = pa.array([zlib.crc32(stored[4 * (end - size) : 4 * end]) for end, size in zip(ends, n)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                start = pa.array(starts[file.as_py()] + before.as_py() + ends - n)
                yield pa.record_batch([keys.values, start, pa.array(n), last], names=["key", "start", "n_tokens", column.split()[0]])

    column = "ids_crc32 long" if checksums else "ids array<int>"
    return blocks.mapInArrow(texts, f"key long, start long, n_tokens long, {column}")


def token_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written files.

    ``tokenizer`` is a tokenizer's JSON file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents").select("doc_id", "text"), path, definition)

    return read_token_files(spark, path, checksums=True).withColumnRenamed("key", "doc_id")
