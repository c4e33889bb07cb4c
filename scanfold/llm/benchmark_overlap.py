"""Benchmark decontamination: passages of benchmark items inside documents, found word for word.

A window is a run of ``width`` words of an item, or the whole of a shorter item. As a document must
hold all of a window's words in their places, one of them is enough to find it: the word of the
window that the fewest documents' words equal. Each occurrence of that word in a document says where
the window would start; the place must fit in the document (length and position bounds), and then the
words there are compared with the window's.

Benchmark items are indexed in blocks of bounded size, and all documents pass each block. The usual
benchmark is one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import append_columns

WIDTH = 10
#: Characters of benchmark text in one block.
BLOCK_CHARS = 1 << 21
#: A short item's words tell nothing if they would meet in their order so many times by chance, in all documents.
BY_CHANCE = 0.001
#: A-Z become a-z; ASCII characters other than letters and digits become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class Windows:
    """The windows of one block of items, by number of word. Words outside the items have number -1."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WIDTH):
        self.items = sorted({name for name, _ in items})
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        place = {name: i for i, name in enumerate(self.items)}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            for start in range(max(1, len(words) - width + 1) if words else 0):
                found.setdefault(tuple(words[start : start + width]), set()).add(place[name])
        self.windows = list(found)
        self.owners = [sorted(owners) for owners in found.values()]

    def telling(self, counts: np.ndarray, total: int, width: int) -> Windows:
        """Leave out short items that documents of ``total`` words may well hold by chance."""
        kept = [len(w) >= width or total * np.prod(counts[list(w)] / max(1, total)) < BY_CHANCE for w in self.windows]
        self.windows, self.owners = ([x for x, keep in zip(part, kept) if keep] for part in (self.windows, self.owners))
        return self

    def order(self, counts: np.ndarray) -> Windows:
        """Choose each window's rarest word, by the counts of all documents' words."""
        keys = [min(range(len(w)), key=lambda i: (counts[w[i]], i)) for w in self.windows]
        words = np.array([w[k] for w, k in zip(self.windows, keys)], np.int64)
        by_word = np.argsort(words, kind="stable")
        self.lengths = np.array([len(w) for w in self.windows], np.int64)[by_word]
        self.offsets = np.array(keys, np.int64)[by_word]
        self.contents = np.full((len(self.windows), max(map(len, self.windows), default=1)), -2, np.int64)
        for row, at in enumerate(by_word):
            self.contents[row, : len(self.windows[at])] = self.windows[at]
        self.holders = [self.owners[at] for at in by_word]
        self.starts = np.searchsorted(words[by_word], np.arange(len(self.numbers) + 1))
        return self

    def numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in the document, and row of the window, of every window that occurs."""
        places = np.flatnonzero(words >= 0)
        first, last = self.starts[words[places]], self.starts[words[places] + 1]
        count = last - first
        rows = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        starts = np.repeat(places, count) - self.offsets[rows]
        fits = (starts >= 0) & (starts + self.lengths[rows] <= len(words))
        starts, rows = starts[fits], rows[fits]
        for at in range(self.contents.shape[1]):
            inside = at < self.lengths[rows]
            same = ~inside | (words[np.minimum(starts + at, len(words) - 1)] == self.contents[rows, at])
            starts, rows = starts[same], rows[same]
        return starts, rows


def word_counts(docs: DataFrame, windows: Windows, text: str) -> tuple[np.ndarray, int]:
    """How often the items' words occur in all documents, and how many words these have."""
    shared = docs.sparkSession.sparkContext.broadcast(windows.numbers)

    def run(batches):
        numbers = shared.value
        counts = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                words = words_of(value.as_py())
                counts += np.bincount(np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words)) + 1, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"word": seen, "n": counts[seen]})

    sums = docs.select(F.col(text).cast("binary")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).toArrow()
    counts = np.zeros(len(windows.numbers) + 1, np.int64)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts[1:], int(counts.sum())


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    rows = ((str(r[0]), bytes(r[1])) for r in benchmark.where(f"`{item}` is not null and `{text}` is not null").select(item, F.col(text).cast("binary")).toLocalIterator())
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += len(row[1])
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    yield block


def merged_ranges(ranges: F.Column) -> F.Column:
    """Sorted ranges, with those that touch or overlap made one."""

    def add(merged, new):
        last = F.try_element_at(merged, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        touches = (F.size(merged) > 0) & (last["end"] >= new["start"])
        return F.when(touches, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))).otherwise(F.concat(merged, F.array(new)))

    return F.aggregate(F.array_sort(ranges), F.expr("cast(array() as array<struct<start:long,end:long>>)"), add)


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, text: str = "text", item: str = "item_id", item_text: str = "text", telling: bool = False) -> DataFrame:
    """``docs`` with what each text has in common with benchmark items.

    Adds ``n_words``; ``hits``, the sorted ranges of words (``start``, ``end`` exclusive, from 0) that lie
    in occurrences of windows; and ``items``, the sorted ids of items with such windows. Existing
    columns of these names are replaced. A null or empty text has no words, and an item without id,
    text or words has no windows. With ``telling``, items shorter than ``width`` count only if their words
    are too rare to meet by chance.
    """

    def passed(docs: DataFrame, block: list[tuple[str, bytes]]) -> DataFrame:
        windows = Windows(block, width)
        counts, total = word_counts(docs, windows, text)
        if telling:
            windows.telling(counts, total, width)
        shared = docs.sparkSession.sparkContext.broadcast(windows.order(counts))

        def make():
            index = shared.value

            def compute(texts):
                n_words, hits, items = [], [], []
                for value in texts.cast(pa.binary()).to_pylist():
                    words = index.numbered(words_of(value))
                    starts, rows = index.occurrences(words)
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + index.lengths[rows], -1)
                    changes = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0])))
                    n_words.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in zip(changes[::2].tolist(), changes[1::2].tolist())])
                    items.append([index.items[i] for i in sorted({i for row in set(rows.tolist()) for i in index.holders[row]})])
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                return [pa.array(n_words, pa.int64()), pa.array(hits, span), pa.array(items, pa.list_(pa.string()))]

            return compute

        return append_columns(docs, text, "n_words long, hits array<struct<start:long,end:long>>, items array<string>", make)

    blocks = _blocks(benchmark, item, item_text)
    marked = passed(docs, next(blocks))
    for block in blocks:
        marked = marked.withColumnsRenamed({"hits": "hits before", "items": "items before"})
        marked = passed(marked, block).withColumns(
            {"hits": merged_ranges(F.concat("hits before", "hits")), "items": F.array_sort(F.array_union("items before", "items"))}
        ).drop("hits before", "items before")
    return marked


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns.

    A short item of common words is no sign of a benchmark, so it removes nothing.
    """
    found = mark_benchmark(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), benchmark, telling=True)
    return found.where(F.size("hits") == 0).select("row.*")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words, words inside benchmark passages, and items found, for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
