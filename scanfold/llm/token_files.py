"""Token ids of a corpus in compact binary files.

The ids of all documents stand in ascending document order, coded with one canonical Huffman code
whose lengths come from the counts of ids in the whole corpus and have a limit. A dataset is a
folder with two Parquet tables, so any store that Spark writes to can hold it:

* ``codes``: ``id, count, length`` for every id that occurs. Codes are handed out in order of
  (length, id), so the lengths alone define them.
* ``blocks``: coded runs of whole documents, each decodable alone: ``part`` and ``block`` number
  them in document order, ``start`` counts the ids before the block in its part, ``keys`` and
  ``sizes`` name its documents and their numbers of ids, ``bits`` is the coded stream and
  ``checkpoints`` the bit offset (unsigned 32-bit) of every 64th id.

A reader looks codes up in a table with one entry for every possible run of ``limit`` bits, and
decodes from all checkpoints of a block side by side.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import ROWS, Memo, append_columns, take_over
from scanfold.session import run_dir

STEP = 64
BLOCK_IDS = 1 << 16
LIMIT = 18

class WordTokenizer:
    """Encodes texts with a vocabulary whose pieces never hold white space, each distinct word of many texts once.

    Most words are letters with some closing marks, which form pieces of their own and count as other words. Letters
    go straight to the tokenizer's merges, and the rest takes all of its steps.
    """

    #: A letter and the marks that close its word.
    CLOSING = r"(\pL)([!-/:-@\[-`{-~]+(?: |$))"
    #: Characters that are the same in every normal form and have one lower-case letter at most.
    LATIN = re.compile("[\0-\u012f\u0131-\u024f]*")

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        # Merges know bytes by a character each: printable ones stand for themselves, the others follow from U+0100.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [byte for byte in range(256) if byte not in plain]
        self.names = {byte: 256 + i for i, byte in enumerate(others)}
        self.words = Memo(self._word)

    def _latin(self, text: str) -> bool:
        return text.isascii() or self.LATIN.fullmatch(text) is not None

    def _all_steps(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isalpha() or not self._latin(word):
            return self._all_steps(word)
        low = word.lower()
        found = [token.id for token in self.merges.tokenize(low if low.isascii() else low.encode().decode("latin-1").translate(self.names))]
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with ``end`` after each, as unsigned 32-bit integers, and where each text's ids end. A null has ``end`` alone."""
        low = [t.lower() if self._latin(t) else t for t in texts.fill_null("").to_numpy(zero_copy_only=False)]
        spaced = pc.replace_substring(pa.array(low, pa.string()), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(spaced, self.CLOSING, r"\1 \2"), " ")
        words = split.flatten().dictionary_encode()
        known = [*map(self.words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.array([end], "<u4").tobytes()]
        sizes, last = np.fromiter(map(len, known), np.int64, len(known)) // 4, split.offsets.to_numpy()[1:]
        which = np.insert(words.indices.to_numpy(), last, len(known) - 1)
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        # How far a word's ids in the list of distinct words stand from their place in the texts.
        away = (np.cumsum(sizes) - sizes)[which] - ends + lengths
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(away, lengths) + np.arange(lengths.sum())]
        return ids, ends[last + np.arange(len(last))]

    def forget(self) -> None:
        self.words.clear()


@lru_cache(maxsize=2)
def word_tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def tokenize(docs: DataFrame, tokenizer: str | None = None, end: int = 1, text: str = "text", ids: str = "ids", planes: bool = False) -> DataFrame:
    """``docs`` with the ids of every whole text and the id ``end`` after them, as binary column ``ids``.

    ``tokenizer`` is a tokenizer file, by default the lower-case one in the folder TOKENIZER_DIR. A
    null or empty text has the end id alone. A column already called ``ids`` is replaced. With ``planes``
    the ids' bytes stand in the order that :func:`to_planes` gives them.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        words = word_tokenizer(content.value)
        take_over(words.forget)

        def compute(texts):
            found, ends = words.encode(texts, end)
            rows = planes_of(found, ends) if planes else [part.tobytes() for part in np.split(found, ends[:-1])]
            return [pa.array(rows, pa.binary())]

        return compute

    return append_columns(docs, text, f"`{ids}` binary", make)


def code_lengths(counts: dict[int, int], limit: int = LIMIT) -> dict[int, int]:
    """Bits for each id: Huffman's lengths, with those over ``limit`` shortened and the rest made to fit.

    One id alone gets one bit. There must be at most ``2 ** limit`` ids.
    """
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids do not fit codes of {limit} bits")
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    heap = [(count, i) for i, (_, count) in enumerate(sorted(counts.items()))]
    heapq.heapify(heap)
    parents, free = {}, len(heap)
    while len(heap) > 1:
        (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
        parents[i] = parents[j] = free
        heapq.heappush(heap, (a + b, free))
        free += 1
    depth = {free - 1: 0}
    for node in range(free - 2, -1, -1):
        depth[node] = depth[parents[node]] + 1
    lengths = {id_: min(depth[i], limit) for i, id_ in enumerate(sorted(counts))}
    room = (1 << limit) - sum(1 << (limit - n) for n in lengths.values())
    rare_first = sorted(counts, key=lambda id_: (counts[id_], id_))
    while room < 0:  # lengthen the rarest ids that still can be
        for id_ in rare_first:
            if room < 0 and lengths[id_] < limit:
                lengths[id_] += 1
                room += 1 << (limit - lengths[id_])
    for id_ in reversed(rare_first):  # give room that is left to the most frequent
        while lengths[id_] > 1 and 1 << (limit - lengths[id_]) <= room:
            room -= 1 << (limit - lengths[id_])
            lengths[id_] -= 1
    return lengths


class CanonicalCode:
    """Codes in order of (length, id), for numpy arrays of ids."""

    def __init__(self, lengths: dict[int, int], limit: int = LIMIT):
        ids, bits = np.array([*lengths.items()], np.int64).reshape(-1, 2).T
        by_length = np.lexsort((ids, bits))
        order, bits = ids[by_length], bits[by_length]
        spans = np.left_shift(1, limit - bits)
        firsts = np.cumsum(spans) - spans
        size = int(order.max(initial=-1)) + 1
        self.limit = limit
        self.codes, self.lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.codes[order], self.lengths[order] = firsts >> (limit - bits), bits
        self.symbols = np.zeros(1 << limit, np.uint32)
        self.widths = np.ones(1 << limit, np.uint8)
        self.symbols[: spans.sum()], self.widths[: spans.sum()] = np.repeat(order, spans), np.repeat(bits, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded stream and the bit offsets of every ``STEP``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        if len(ids) and ends[-1] >= 1 << 32:
            raise ValueError("a document's coded ids exceed 512 MB")
        size = int(ends[-1] + 7 >> 3) + 4 if len(ids) else 4
        # A code of up to 31 bits lies in the 32-bit word where it starts and the next one. Codes never overlap, so sums join them.
        shifted, word = self.codes[ids] << (63 - lengths - (starts & 31)), starts >> 5
        stream = np.bincount(word, shifted >> 31, size // 4 + 2)
        stream[1:] += np.bincount(word, (shifted & 0x7FFFFFFF) << 1, size // 4 + 2)[:-1]
        return stream.astype(">u4").tobytes()[:size], starts[::STEP].astype("<u4").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block; every checkpoint's ids are read side by side."""
        stream = np.frombuffer(bits, np.uint8).astype(np.int64)
        windows = stream[:-3] << 24 | stream[1:-2] << 16 | stream[2:-1] << 8 | stream[3:]
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        ids = np.empty((STEP, len(at)), np.uint32)
        for row in range(STEP):
            window = windows[np.minimum(at >> 3, len(windows) - 1)] >> (32 - self.limit - (at & 7)) & ((1 << self.limit) - 1)
            ids[row] = self.symbols[window]
            at += self.widths[window]
        return ids.T.reshape(-1)[:count]


def to_planes(ids: bytes | None) -> bytes:
    """The numbers' first bytes, then their second ones and so on: what Spark writes between steps packs better so."""
    return np.frombuffer(ids or b"", np.uint8).reshape(-1, 4).T.tobytes()


def planes_of(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """:func:`to_planes` of several rows' numbers that stand one after another up to ``ends``."""
    planes = [(ids >> shift).astype(np.uint8).tobytes() for shift in (0, 8, 16, 24)]
    return [b"".join([plane[a:b] for plane in planes]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def from_planes(planes: bytes) -> np.ndarray:
    first, second, third, fourth = np.frombuffer(planes, np.uint8).reshape(4, -1).astype("<u4")
    return first | second << 8 | third << 16 | fourth << 24


def count_ids(df: DataFrame, planes: str = "planes") -> dict[int, int]:
    """How often each id occurs in all rows of byte planes; the result has one entry per id of the vocabulary."""

    def run(batches):
        counts = np.zeros(0, np.int64)
        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            ids = np.concatenate([from_planes(row) for row in part.column(0).to_pylist()])
            found = np.bincount(ids, minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen.astype(np.int64), "n": counts[seen]})

    sums = df.select(planes).mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return {row["id"]: row["n"] for row in sums}


def write_token_files(df: DataFrame, path: str, key: str = "doc_id", ids: str = "ids", limit: int = LIMIT, planes: bool = False) -> None:
    """Write the rows' ids (binary, unsigned 32-bit) in ascending order of ``key`` to the new folder ``path``.

    ``planes`` says that the ids come as :func:`to_planes` orders their bytes.

    Repeated keys stay, in the order of their contents; null keys come first; null ids count as none.
    """
    spark = df.sparkSession
    staged = run_dir(spark, "token-ids")
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(ids).alias("planes"))
    if not planes:
        make = lambda: lambda rows: [pa.array([to_planes(row) for row in rows.to_pylist()], pa.binary())]
        rows = append_columns(rows.withColumnRenamed("planes", "ids"), "ids", "planes binary", make).select("key", "planes")
    rows.write.parquet(staged, compression="zstd")
    rows = spark.read.parquet(staged)
    counts = count_ids(rows)
    lengths = code_lengths(counts, limit)
    table = [(id_, counts[id_], lengths[id_]) for id_ in sorted(counts)]
    spark.createDataFrame(table, "id long, count long, length int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches):
        code, part = CanonicalCode(shared.value, limit), TaskContext.get().partitionId()
        start, block, keys, found, held = 0, 0, [], [], 0

        def coded():
            numbers = np.concatenate(found)
            bits, checkpoints = code.encode(numbers)
            return pa.record_batch(
                [[part], [block], [start], pa.array([keys], pa.list_(pa.int64())), pa.array([list(map(len, found))], pa.list_(pa.int64())),
                 pa.array([bits], pa.binary()), pa.array([checkpoints], pa.binary())],
                names=["part", "block", "start", "keys", "sizes", "bits", "checkpoints"],
            )

        for batch in batches:
            for name, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(name)
                found.append(from_planes(row.as_py()))
                held += len(found[-1])
                if held >= BLOCK_IDS:
                    yield coded()
                    start, block, keys, found, held = start + held, block + 1, [], [], 0
        if keys:
            yield coded()

    order = ["key", F.xxhash64("planes"), "planes"]
    rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).select("key", "planes").mapInArrow(
        run, "part long, block long, start long, keys array<long>, sizes array<long>, bits binary, checkpoints binary"
    ).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key, start, ids`` of every written row: its ids (binary), and the number of all ids before them."""
    lengths = spark.sparkContext.broadcast({r["id"]: r["length"] for r in spark.read.parquet(f"{path}/codes").collect()})
    limit = max([LIMIT, *lengths.value.values()])
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n")).orderBy("part").collect()
    ends = np.cumsum([0, *(row["n"] for row in parts)])
    before = {row["part"]: int(end) for row, end in zip(parts, ends)}

    def run(batches):
        code = CanonicalCode(lengths.value, limit)
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, keys, sizes, bits, checkpoints = (column[row].as_py() for column in batch.columns)
                ids = code.decode(bits, checkpoints, sum(sizes))
                ends = np.cumsum([0, *sizes])
                yield pa.record_batch(
                    [pa.array(keys, pa.int64()), pa.array(ends[:-1] + before[part] + start, pa.int64()),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=[key, "start", "ids"],
                )

    return blocks.select("part", "start", "keys", "sizes", "bits", "checkpoints").mapInArrow(run, f"`{key}` long, start long, ids binary")


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, number of ids and checksum, read back from the token files of the whole corpus."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    write_token_files(tokenize(docs, planes=True).drop("text"), path, planes=True)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
