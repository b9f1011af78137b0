"""Group near-duplicate documents by consistent weighted sampling of their shingles.

A document is the bag of its runs of five words, weighted by frequency and by how
rare they are in the corpus. Improved consistent weighted sampling draws one
shingle for each of a number of hash functions, so that two documents draw alike
as often as their weighted Jaccard similarity says. Documents that agree in a
whole band of draws are candidates, and the exact similarity decides.

Groups of copies may be of any size. The task that compares the documents of a
bucket also holds their shingles and takes their exact similarity. It only hands on
links between documents that no earlier link connects, fewer than there are
documents. Large buckets are split, and documents that this leaves in different
groups are compared across the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.components import connected_components
from marketstar.llm.texts import flat_utf8, mix, text_slices, word_hashes
from marketstar.runtime import scratch_folder

SHINGLE_WORDS, THRESHOLD = 5, 0.8
BANDS, BAND_DRAWS = 14, 4
DRAWS = BANDS * BAND_DRAWS
PICK_BITS = 15
#: Shingles are counted in so many cells. Those in under a tenth of the documents weigh alike, twice as much as one in
#: all documents. A steeper weight would part a large group of near copies: what they share is frequent, their edits aren't.
CELL_BITS, RARE = 18, 0.1
#: Documents of a bucket that are compared in one piece, and their shingles.
PIECE, PIECE_SHINGLES = 4000, 4_000_000
#: Share of equal draws from which a pair is verified.
MAYBE = 0.6
_HASH_BITS = 44
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingles(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of every distinct shingle, in that order. A shorter text is one shingle."""
    hashes, first = word_hashes(*flat_utf8(column))
    text = np.repeat(np.arange(len(column)), np.diff(first))
    end = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(hashes))
    keep = (at + words <= end) | (at == first[text])
    at, end, text = at[keep], end[keep], text[keep]
    hashes = np.concatenate((hashes, np.zeros(words, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for i in range(words):
        total += np.where(at + i < end, hashes[at + i], np.uint64(0)) * _PLACES[i]
    keys = np.sort((text.astype(np.uint64) << np.uint64(_HASH_BITS)) | (mix(total) >> np.uint64(64 - _HASH_BITS)))
    fresh = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    counts = np.diff(np.append(fresh, len(keys)))
    keys = keys[fresh]
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), counts


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_HASH_BITS - CELL_BITS)).astype(np.int64)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The weight of a shingle by its cell, from the document frequencies of all shingles.

    The table has a fixed size. What the many rare shingles add to each cell is
    alike and is taken off, so a cell shows its frequent shingles.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.zeros(1 << CELL_BITS, np.int64), 0
        for part in text_slices(batches, "text"):
            cells += np.bincount(_cells(shingles(part.column("text"))[1]), minlength=len(cells))
            rows += len(part)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.append(used, -1)), "times": pa.array(np.append(cells[used], rows))})

    found = texts.select("text").mapInArrow(counted, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    found = found.toPandas()
    documents = max(1, found["times"][found["cell"] < 0].sum())
    cells = np.zeros(1 << CELL_BITS)
    used = found[found["cell"] >= 0]
    cells[used["cell"]] = used["times"]
    share = np.clip((cells - cells.mean()) / documents, RARE, 1)
    return (1 - np.log10(share)).astype(np.float32)


@lru_cache(1)
def _chances() -> tuple[np.ndarray, ...]:
    """For each draw a multiplier, and triples of random numbers that shingles pick from."""
    rng = np.random.default_rng(23)
    rate = rng.gamma(2, 1, (DRAWS, 1 << PICK_BITS)).astype(np.float32)
    start = rng.random((DRAWS, 1 << PICK_BITS), np.float32)
    cost = np.log(rng.gamma(2, 1, (DRAWS, 1 << PICK_BITS))).astype(np.float32)
    return rng.integers(0, 2**63, DRAWS, np.uint64) * np.uint64(2) + np.uint64(1), rate, start, cost


def weighted_draws(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The draws of each text, as rows of 32-bit numbers; ``first`` has each text's first shingle."""
    multipliers, rates, starts, costs = _chances()
    level = np.log(weights)
    place = np.arange(len(hashes), dtype=np.int64)
    out = np.empty((len(first), DRAWS), np.uint32)
    for d in range(DRAWS):
        pick = ((hashes * multipliers[d]) >> np.uint64(64 - PICK_BITS)).astype(np.int64)
        rate, start = rates[d][pick], starts[d][pick]
        step = np.floor(level / rate + start)
        value = (costs[d][pick] - rate * (step - start + 1)).view(np.int32).astype(np.int64)
        ordered = value ^ ((value >> 63) & 0x7FFFFFFF)  # integers in the order of the floating-point numbers
        least = np.minimum.reduceat((ordered << 32) | place, first) & 0xFFFFFFFF
        out[:, d] = mix(hashes[least] + step[least].astype(np.int64).view(np.uint64) * _PLACES[0]) >> np.uint64(32)
    return out


def _signatures(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        text, hashes, counts = shingles(part.column("text"))
        if not len(text):
            continue
        first = np.flatnonzero(np.diff(text, prepend=-1))
        draws = weighted_draws(hashes, weights[_cells(hashes)] * counts.astype(np.float32), first)
        bag = mix(hashes + counts.astype(np.uint64) * _PLACES[1])
        bands = np.zeros((len(first), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_DRAWS):
            bands = mix(bands + draws[:, i::BAND_DRAWS])
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id").take(pa.array(text[first])),
            "bag": pa.array(np.add.reduceat(bag, first).view(np.int64)),
            "bag2": pa.array(np.add.reduceat(mix(bag), first).view(np.int64)),
            "words": pa.array(np.add.reduceat(counts, first)),
            "draws": pa.array([row.tobytes() for row in draws], pa.binary()),
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
        })


def _shingle_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text as 32-bit hashes, repeated ones several times."""
    for part in text_slices(batches, "text"):
        text, hashes, counts = shingles(part.column("text"))
        bags = np.repeat((hashes >> np.uint64(_HASH_BITS - 32)).astype(np.uint32), counts)
        ends = np.cumsum(np.bincount(text, weights=counts, minlength=len(part))).astype(np.int64).tolist()
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([bags[i:j].tobytes() for i, j in zip([0, *ends], ends)], pa.binary())], ["id", "shingles"])


class Piece:
    """Documents that may be alike, with their draws and weighted shingles."""

    def __init__(self, draws: np.ndarray, bags: list[bytes], weights: np.ndarray):
        every = np.frombuffer(b"".join(bags), np.uint32)
        owner = np.repeat(np.arange(len(bags)), [len(bag) // 4 for bag in bags])
        keys, counts = np.unique((owner.astype(np.uint64) << np.uint64(32)) | every, return_counts=True)
        values, self.shingle = np.unique(keys & np.uint64(0xFFFFFFFF), return_inverse=True)
        owner = (keys >> np.uint64(32)).astype(np.int64)
        self.weight = weights[(values >> np.uint64(32 - CELL_BITS)).astype(np.int64)][self.shingle] * counts.astype(np.float64)
        self.first = np.searchsorted(owner, np.arange(len(bags) + 1))
        self.total = np.bincount(owner, weights=self.weight, minlength=len(bags))
        self.draws, self._own = draws, np.zeros(len(values))

    def similar(self, one: int, others: np.ndarray, threshold: float) -> np.ndarray:
        """Those of ``others`` whose weighted Jaccard similarity to one document reaches the threshold."""
        others = others[(self.draws[others] == self.draws[one]).mean(axis=1) >= MAYBE]
        if not len(others):
            return others
        mine = slice(self.first[one], self.first[one + 1])
        self._own[self.shingle[mine]] = self.weight[mine]
        sizes = self.first[others + 1] - self.first[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.first[others] - ends + sizes, sizes)
        common = np.add.reduceat(np.minimum(self._own[self.shingle[places]], self.weight[places]), ends - sizes)
        self._own[self.shingle[mine]] = 0
        return others[common / np.maximum(self.total[one] + self.total[others] - common, 1e-9) >= threshold]


def connecting_links(piece: Piece, label: np.ndarray, asks: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between similar documents of different groups, each of which joins two groups.

    Every document that asks is compared with all that don't, or with all later
    ones if every document asks. Documents of a group needn't be compared.
    """
    links, label, everyone = [], label.copy(), asks.all()
    for one in np.flatnonzero(asks).tolist():
        others = np.arange(one + 1, len(label)) if everyone else np.flatnonzero(~asks)
        others = others[label[others] != label[one]]
        if not len(others):
            continue
        found = piece.similar(one, others, threshold)
        groups, seen = np.unique(label[found], return_index=True)
        links += [(one, other) for other in found[seen].tolist()]
        label[np.isin(label, groups)] = label[one]
    return links


def _link_pieces(batches: Iterator[pa.RecordBatch], weights: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """The links of every piece. Rows of a piece follow each other, perhaps into the next batch."""
    keys = ("band", "piece", "piece2")

    def linked(rows: pa.Table) -> pa.RecordBatch:
        changed = np.zeros(len(rows), bool)
        for name in keys:
            changed |= np.diff(rows.column(name).to_numpy(), prepend=rows.column(name)[0].as_py()) != 0
        starts = [0, *np.flatnonzero(changed).tolist(), len(rows)]
        ids, label, asks = (rows.column(name).to_numpy() for name in ("id", "label", "asks"))
        out = [ids[:0]]
        for start, end in zip(starts, starts[1:]):
            part = rows.slice(start, end - start)
            draws = np.frombuffer(b"".join(part.column("draws").to_pylist()), np.uint32).reshape(-1, DRAWS)
            piece = Piece(draws, part.column("shingles").to_pylist(), weights)
            links = connecting_links(piece, label[start:end], asks[start:end], threshold)
            out.append(ids[start:end][np.array(links, np.int64).ravel()])
        pairs = np.concatenate(out).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        if not len(rows):
            continue
        same = np.ones(len(rows), bool)
        for name in keys:
            same &= rows.column(name).to_numpy() == rows.column(name)[len(rows) - 1].as_py()
        last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if last:
            yield linked(rows.slice(0, last))
        kept = rows.slice(last)
    if kept is not None and len(kept):
        yield linked(kept)


def _groups_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of buckets that hold several groups, in pieces where any two of different groups meet.

    All but those of a bucket's largest group ask. All are asked.
    """
    rows = shared.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "band", "pieces", F.coalesce("component", "id").alias("label"))
    sizes = rows.groupBy("band", "label").agg(F.count("*").alias("times")).groupBy("band").agg(
        F.sum("times").alias("size"), F.max(F.struct("times", "label")).alias("largest")).where("size > largest.times")
    rows = rows.join(sizes, "band").withColumn("asking", F.ceil(F.col("pieces") * (1 - F.col("largest.times") / F.col("size"))))

    def dealt(rows: DataFrame, own: str, own_pieces: str, other: str, other_pieces: str, asks: bool) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_pieces))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_pieces) - 1))).select(
            "id", "band", "label", "piece", "piece2", F.lit(asks).alias("asks"))

    return dealt(rows.where("label <> largest.label"), "piece", "asking", "piece2", "pieces", True).unionByName(
        dealt(rows, "piece2", "pieces", "piece", "asking", False))


def near_duplicate_groups(
    documents: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of every document, as (id, group_id): the smallest id among documents linked to it.

    Two documents are linked if their weighted Jaccard similarity is at least
    ``threshold``; groups are what links connect. White space and ASCII case
    don't matter. Documents without words are alone in their group, and rows
    with a null id have none. Rows that share an id are one document.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    weights = shingle_weights(texts)
    signed = kept(texts.where("id IS NOT NULL").mapInArrow(
        lambda batches: _signatures(batches, weights), "id long, bag long, bag2 long, words long, draws binary, bands array<long>"), "signatures")

    # Documents with the same shingles are one from here on.
    bags = signed.groupBy("bag", "bag2").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    copies = kept(signed.select("id", "bag", "bag2").join(bags.where("times > 1"), ["bag", "bag2"]).where("id <> first").select(
        "id", "first"), "copies")
    banded = signed.join(copies, "id", "left_anti").select("id", "words", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.sum("words").alias("words")).where("size > 1")
    pieces = F.greatest(F.ceil(F.col("size") / PIECE), F.ceil(F.col("words") / PIECE_SHINGLES))
    shared = kept(banded.select("id", "band").join(shared.select("band", pieces.alias("pieces")), "band"), "buckets")

    involved = texts.join(shared.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    bagged = kept(involved.mapInArrow(_shingle_bags, "id long, shingles binary").join(signed.select("id", "draws"), "id"), "shingles")

    def linked(rows: DataFrame, name: str) -> DataFrame:
        """Links within the pieces that ``rows`` name as (id, band, piece, piece2, label, asks)."""
        whole = rows.join(bagged, "id").repartition("band", "piece", "piece2").sortWithinPartitions("band", "piece", "piece2", "id")
        columns = ("id", "band", "piece", "piece2", "label", "asks", "draws", "shingles")
        return kept(whole.select(*columns).mapInArrow(lambda batches: _link_pieces(batches, weights, threshold), "a long, b long"), name)

    links = linked(shared.select(
        "id", "band", F.pmod(F.xxhash64("id"), "pieces").alias("piece"), F.lit(0).cast("long").alias("piece2"),
        F.col("id").alias("label"), F.lit(True).alias("asks")), "links")
    groups = connected_components(links)
    split = shared.where("pieces > 1")
    if not split.isEmpty():
        links = links.unionByName(linked(_groups_apart(split, groups), "links-apart"))
        groups = connected_components(links)

    copies = copies.join(groups, copies["first"] == groups["node"], "left").select("id", F.coalesce("component", "first").alias("group_id"))
    grouped = groups.select(F.col("node").alias("id"), F.col("component").alias("group_id")).unionByName(copies)
    grouped = grouped.groupBy("id").agg(F.min("group_id").alias("group_id"))
    return texts.select("id").join(grouped, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("group_id", "id").alias("group_id"))
