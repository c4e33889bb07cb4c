"""Near copies: documents whose word shingles overlap by a given Jaccard similarity, in groups.

Two sets that overlap enough share several of their rarest shingles: if ``o`` shingles must be
common, the ``size - o + m`` rarest of each hold at least ``m`` common ones. The search runs in steps:

1. Two sketches of fixed size count the shingles and the words of all texts. They define one order of
   rarity: shingles that stand out in their sketch come last, by count; others come in the order of how
   often their words would meet by chance.
2. Every distinct set sends its rarest shingles to the partitions that own them, packed in arrays. The
   more chance candidates a set's size makes likely, the larger is its ``m``. The first set seen with a
   shingle is its pivot, and later ones join the pivot's group. So all that share a shingle meet in a
   group, and shingles of one set end there. Sets with less than ``m`` shared shingles have no link.
3. Groups are compared in blocks of bounded size, each block against each. A document lengthens its
   prefix with its number of candidates, and a pair must then share that many more shingles before
   whole sets are compared. A block reports links that connect what it found, not every pair.
4. Links are followed to the smallest document of each component.

Documents with equal sets act as one, and different texts of one document are sets of their own. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.llm.columns import ROWS, Memo, take_over
from scanfold.plans.graph import connected_components
from scanfold.session import run_dir, shuffles_dropped_after_use

#: Each sketch has 2 ** SKETCH_BITS counters.
SKETCH_BITS = 18
#: Shingles packed before they are sent, owned by one partition, and compared in one block.
PACKED, OWNED, COMPARED = 1 << 19, 1 << 21, 1 << 18
#: Sets of a block whose overlaps are held at once, with as many others: a block of short texts has thousands.
TOGETHER = 512
#: The most shared prefix shingles asked of a pair.
MOST_SHARED = 8
#: A set meets about one other by chance for so many shingles, at most.
CHANCE = 14
MIX = np.uint64(0x9E3779B97F4A7C15)

_words = Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"), 1 << 17)


def _runs(text: bytes, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words, where each first starts, and the hash of every word."""
    found = text.lower().split()
    hashes = np.fromiter(map(_words.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = np.full(len(found) - width + 1 if width else 0, width, np.uint64)
    for at in range(width):
        runs = (runs ^ hashes[at : at + len(runs)]) * MIX
        runs ^= runs >> np.uint64(31)
    return *np.unique(runs, return_index=True), hashes


def shingles(text: bytes, words: int) -> np.ndarray:
    """The set of a text; a shorter text is one run, and a text without words has none.

    ASCII white space separates words, and A-Z count as a-z.
    """
    return _runs(text, words)[0]


def fingerprint(found: np.ndarray) -> int:
    """The number of a set, whatever its order."""
    return int.from_bytes(hashlib.blake2b(np.sort(found).tobytes(), digest_size=8).digest(), "little", signed=True)


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _counted(text: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of a text, and what it adds to the two sketches: buckets of shingles, then of words."""
    runs, _, hashes = _runs(text, words)
    return runs, np.concatenate([_bucket(runs), _bucket(hashes) + (1 << SKETCH_BITS)])


@dataclass
class Rarity:
    """The order of shingles by the sketches: logarithms of counts that stand out (else 0), and of words' shares."""

    runs: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Rarity:
        runs, words = np.split(counts.astype(float), 2)
        usual = runs.mean()
        above = np.where(runs > usual + 6 * np.sqrt(usual) + 1, runs - usual, 0)
        return cls(np.log1p(above).astype(np.float32), np.log((words + 1) / (words.sum() + 1)).astype(np.float32))

    def rarest_first(self, text: bytes, words: int) -> np.ndarray:
        """The set of a text in this order, the same for any two shingles in every text."""
        runs, first, hashes = _runs(text, words)
        known, width = self.words[_bucket(hashes)], min(words, len(hashes))
        chance = sum((known[first + at] for at in range(width)), np.zeros(len(runs), np.float32))
        common = self.runs[_bucket(runs)]
        return runs[np.argsort(np.where(common > 0, common, chance), kind="stable")]


def needed(size, percent: int):
    """How many shingles of a set another must hold to be linked with it."""
    return -(-size * percent // 100)


def asked(size):
    """How many shared prefix shingles a set of this size asks of a link: one more for every ``CHANCE`` shingles."""
    return 1 + size // CHANCE


def _content(value: pa.Scalar) -> bytes:
    return value.as_py() or b""


def summarise(docs: DataFrame, words: int) -> DataFrame:
    """A row for each document with its set's size and fingerprint and its text's hash, and one for each task with its two sketches."""

    def run(batches):
        take_over(_words.clear)
        counts = np.zeros(2 << SKETCH_BITS, np.int64)
        for batch in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            sets, added = zip(*(_counted(_content(text), words) for text in batch.column(1)))
            for buckets in added:
                np.add.at(counts, buckets, 1)
            yield pa.record_batch(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()), batch.column(2), pa.nulls(len(sets), pa.binary())],
                names=["doc", "size", "node", "content", "counts"],
            )
        yield pa.record_batch([*[pa.nulls(1, pa.int64())] * 4, pa.array([counts.tobytes()])], names=["doc", "size", "node", "content", "counts"])

    return docs.select("doc", "text", F.xxhash64("text")).mapInArrow(run, "doc long, size long, node long, content long, counts binary")


def total_counts(summary: DataFrame) -> np.ndarray:
    """The sketches of the whole corpus, which have one size at any input."""

    def run(batches):
        counts = np.zeros(2 << SKETCH_BITS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.frombuffer(value.as_py(), np.int64)
        yield pa.record_batch({"bucket": np.arange(len(counts)), "n": counts})

    sums = summary.where("counts is not null").select("counts").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 << SKETCH_BITS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def dealt_shingles(docs: DataFrame, rarity: Rarity, parts: int, words: int, percent: int) -> DataFrame:
    """``tokens, nodes``: packed arrays of every set's rarest shingles and the sets that have them.

    Each of the ``parts`` partitions owns an equal share of all shingles and gets these alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def pack(tokens, nodes, sizes):
        owned = np.concatenate(tokens)
        holders = np.repeat(np.array(nodes, np.int64), sizes)
        part = (owned % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        seen, starts = np.unique(part[order], return_index=True)
        owned, holders = np.split(owned[order], starts[1:]), np.split(holders[order], starts[1:])
        return pa.record_batch([pa.array(seen, pa.int32()), pa.array([o.tobytes() for o in owned]), pa.array([h.tobytes() for h in holders])], names=["part", "tokens", "nodes"])

    def send(batches):
        take_over(_words.clear)
        tokens, nodes, sizes, sent = [], [], [], set()
        for batch in batches:
            for text in batch.column(1):
                found = shared.value.rarest_first(_content(text), words)
                if not len(found) or (node := fingerprint(found)) in sent:
                    continue
                sent.add(node)
                tokens.append(found[: len(found) - needed(len(found), percent) + asked(len(found))])
                nodes.append(node)
                sizes.append(len(tokens[-1]))
                if sum(sizes) >= PACKED:
                    yield pack(tokens, nodes, sizes)
                    tokens, nodes, sizes = [], [], []
        if nodes:
            yield pack(tokens, nodes, sizes)

    packed = docs.mapInArrow(send, "part int, tokens binary, nodes binary")
    return packed.repartitionById(parts, "part").select("tokens", "nodes")


def pivot_groups(docs: DataFrame, rarity: Rarity, owners: int, words: int, percent: int) -> DataFrame:
    """``pivot, node, shared``: sets that share so many of their rarest shingles with others, by the first set that has them.

    Packed rows meet in sorted order, so a task that runs again finds the same pivots, in whatever order its input arrives.
    """
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, owners)

    def meet(batches):
        known, pivots, met = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        for batch in batches:
            for tokens, nodes in zip(batch.column(0), batch.column(1)):
                tokens, nodes = np.frombuffer(tokens.as_py(), np.uint64), np.frombuffer(nodes.as_py(), np.int64)
                new, first = np.unique(tokens, return_index=True)
                at = np.searchsorted(known, new)
                first = first[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != new)] if len(known) else first
                known, pivots = np.concatenate([known, tokens[first]]), np.concatenate([pivots, nodes[first]])
                order = np.argsort(known, kind="stable")
                known, pivots, met = known[order], pivots[order], np.concatenate([met, np.zeros(len(first), bool)])[order]
                at = np.searchsorted(known, tokens)
                at, nodes = at[pivots[at] != nodes], nodes[pivots[at] != nodes]
                fresh = np.unique(at[~met[at]])
                met[fresh] = True
                pairs = np.stack([pivots[np.concatenate([at, fresh])], np.concatenate([nodes, pivots[fresh]])])
                pairs, shared = np.unique(pairs, axis=1, return_counts=True)
                yield pa.record_batch({"pivot": pairs[0], "node": pairs[1], "shared": shared})

    sent = dealt_shingles(docs, rarity, parts, words, percent).sortWithinPartitions("nodes", "tokens")
    return sent.mapInArrow(meet, "pivot long, node long, shared long").groupBy("pivot", "node").agg(F.sum("shared").alias("shared"))


def with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The members of groups that have another one of a size that allows a link.

    Sizes are counted in steps of half the largest allowed ratio, so a partner is at most two steps away.
    """
    step = F.floor(1.999 * F.log("size") / math.log(100 / min(percent, 99.99))).alias("step")
    placed = members.select("*", step)
    near = F.explode(F.array(*(F.col("step") + away for away in range(-2, 3)))).alias("step")
    counts = placed.groupBy("pivot", "step").count().select("pivot", "count", near)
    shared = counts.groupBy("pivot", "step").agg(F.sum("count").alias("count")).where(F.col("count") > 1)
    return placed.join(shared, ["pivot", "step"], "left_semi").drop("step")


def compared_blocks(docs: DataFrame, groups: DataFrame, nodes: DataFrame, rarity: Rarity, words: int, percent: int) -> DataFrame:
    """``pivot, i, j, side, doc, node, found``: every set of a group in each pair of blocks that has it, rarest shingle first.

    ``nodes`` has the smallest document (``doc``) and the ``size`` of every fingerprint (``node``).
    """
    enough = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / CHANCE)
    sharing = groups.groupBy("node").agg(F.sum("shared").alias("shared")).join(nodes, "node").where(F.col("shared") >= enough).drop("shared")
    members = with_partners(groups.select("pivot", "node").join(sharing, "node"), percent)
    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("size") / COMPARED).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(blocks, "pivot").select("doc", "node", "pivot", side.alias("side"), other.alias("other"))
    place = F.struct("pivot", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side")
    places = placed.groupBy("doc", "node").agg(F.collect_list(place).alias("places"))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        take_over(_words.clear)
        rows, held = [], 0
        for batch in batches:
            for text, doc, node, places in zip(*batch.columns):
                found = shared.value.rarest_first(_content(text), words)
                if len(found) and fingerprint(found) == node.as_py():
                    for place in places.as_py():
                        rows.append(place | {"doc": doc.as_py(), "node": node.as_py(), "found": found.tobytes()})
                        held += found.nbytes
                        if held >= 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("pivot", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("side", pa.int32()), ("doc", pa.int64()), ("node", pa.int64()), ("found", pa.binary())])
    return docs.join(places, "doc").select("text", "doc", "node", "places").mapInArrow(run, "pivot long, i int, j int, side int, doc long, node long, found binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    elements = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    common = count[column] > 1
    column, owners = np.unique(column[common], return_inverse=True)[1], owners[common]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    result = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[part], column[part] - first] = 1
        result += holds @ holds.T
    return result.astype(np.int64)


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one that a chain of links within the block leads to.

    ``sets`` are in order of rarity. If there are two sides, only pairs across them are compared.
    """
    sizes = np.array(list(map(len, sets)))
    least = needed(sizes, percent)
    first = [found[: size - need + 1] for found, size, need in zip(sets, sizes, least)]
    _, column, holders = np.unique(np.concatenate(first), return_inverse=True, return_counts=True)
    starts = np.cumsum([0, *map(len, first[:-1])])
    cost = np.add.reduceat(holders[column] - 1, starts)
    asked = np.minimum(np.minimum(1 + np.log2(1 + cost).astype(np.int64), MOST_SHARED), least)
    prefixes = [found[: size - need + m] for found, size, need, m in zip(sets, sizes, least, asked)]
    two_sides = len(np.unique(sides)) > 1
    label, parts = np.arange(len(sets)), np.arange(len(sets)) // TOGETHER
    for i, j in combinations_with_replacement(range(parts[-1] + 1), 2):
        some = np.flatnonzero((parts == i) | (parts == j))
        apart = label[some][:, None] != label[some]
        if i != j:
            apart &= parts[some][:, None] != parts[some]
        if two_sides:
            apart &= sides[some][:, None] != sides[some]
        if not apart.any():
            continue
        size, least_shared = sizes[some], asked[some]
        apart &= 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
        pairs = np.triu((overlaps([prefixes[k] for k in some]) >= np.minimum.outer(least_shared, least_shared)) & apart, 1)
        involved = np.flatnonzero(pairs.any(0) | pairs.any(1))
        if len(involved):
            common = overlaps([sets[k] for k in some[involved]])
            union = np.add.outer(size[involved], size[involved]) - common
            a, b = np.nonzero(pairs[np.ix_(involved, involved)] & (100 * common >= percent * union))
            label = joined(label, some[involved[a]], some[involved[b]])
    return label


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the first member of everyone's group, after the groups of each ``a`` and ``b`` became one."""
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
    return label


def links(blocks: DataFrame, percent: int) -> DataFrame:
    """``host, item``: sets that belong together have an ``item`` in common. A host is a set's smallest document and its fingerprint."""

    def compare(rows):
        docs, nodes, sides, found = zip(*{row[1]: row for row in rows}.values())
        label = linked([np.frombuffer(f, np.uint64) for f in found], np.array(sides), percent)
        together = np.bincount(label, minlength=len(docs))[label] > 1
        docs, nodes = np.array(docs, np.int64), np.array(nodes, np.int64)
        hosts = pa.StructArray.from_arrays([pa.array(docs[together]), pa.array(nodes[together])], ["doc", "node"])
        return pa.record_batch({"host": hosts, "item": nodes[label[together]]})

    def run(batches: Iterator[pa.RecordBatch]):
        current, rows = None, []
        for batch in batches:
            for *key, side, doc, node, found in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if len(rows) > 1:
                        yield compare(rows)
                    current, rows = key, []
                rows.append((doc, node, side, found))
        if len(rows) > 1:
            yield compare(rows)

    key = ["pivot", "i", "j"]
    return blocks.repartition(*key).sortWithinPartitions(*key, "doc", "node").mapInArrow(run, "host struct<doc:long,node:long>, item long").distinct()


def _grouped(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc, size, node, content`` of every row, the smallest ``component`` document, and whether the row stands for it (``first``)."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    path = run_dir(spark, "near-copies")
    summarise(docs, words).write.parquet(path)
    summary = spark.read.parquet(path)
    sets = summary.where("counts is null").drop("counts")
    least = F.min(F.struct("doc", "content"))
    nodes = sets.where("doc is not null and node is not null").groupBy("node").agg(least.alias("least"), F.max("size").alias("size"))
    named = docs.where("doc is not null")
    with shuffles_dropped_after_use(spark):
        counts = total_counts(summary)
        rarity = Rarity.of(counts)
        owners = int(counts[: 1 << SKETCH_BITS].sum()) * (101 - percent) // 100 // OWNED + 1
        groups = pivot_groups(named, rarity, owners, words, percent).checkpoint()
        edges = links(compared_blocks(named, groups, nodes.select("node", "least.doc", "size"), rarity, words, percent), percent)
        labels = connected_components(edges, spark)
    components = nodes.drop("size").join(labels.select("host.node", "label"), "node", "left")
    first = (F.struct("doc", "content") == F.col("least")) & (F.coalesce("label.node", "node") == F.col("node"))
    return sets.join(components, "node", "left").select(
        "doc", "size", "node", "content", F.when(F.col("doc").isNotNull(), F.coalesce("label.doc", "least.doc", "doc")).alias("component"), first.alias("first")
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns ``key, n_shingles, component_id`` for every row of ``docs``: the set's size and the smallest
    key that can be reached by links. A text without words has no shingles and no links. A row without
    a key takes no part and has no component. Rows with the same key and text stay as many rows, and
    different texts with the same key are not linked by it.
    """
    return _grouped(docs, words, percent, key, text).select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest key of each group of near copies, once if it is repeated.

    Documents without words stay, and so do rows without a key, once for each text. Where a key has several
    texts, each stays or goes by its own group.
    """
    found = _grouped(docs, words, percent, key, text)
    copies = found.where("doc is not null and node is not null and not first").select("doc", "content").distinct()
    content = F.xxhash64(docs[text].cast("binary"))
    kept = docs.join(copies, (docs[key].cast("long") == copies["doc"]) & (content == copies["content"]), "left_anti")
    same = Window.partitionBy(key, F.xxhash64(F.col(text).cast("binary"))).orderBy(F.lit(1))
    return kept.withColumn("repeat of the row", F.row_number().over(same)).where("`repeat of the row` = 1").drop("repeat of the row")


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document by four-word shingles of 85 % similarity or more."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), words=4, percent=85)
