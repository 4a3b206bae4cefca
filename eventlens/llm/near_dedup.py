"""Near-duplicate documents: MinHash bands, exact confirmation, connected components.

Equal shingle sets are one node from the start, so thousands of copies cost as much as one text.
Nodes that share a band of minima gather round the smallest id of that band; inside such a
gathering signatures pick the pairs worth a full comparison of the sets, and only links that join
something new are passed on. Alternating large and small stars then label the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.llm.stored import stored
from eventlens.session import checkpointed, ship_package

ROWS_PER_BAND = 5
BANDS = 26
#: Shingles of one gathering that a task compares; larger ones are compared in pairs of blocks.
BLOCK_SHINGLES = 1_000_000

_A = np.random.default_rng(1).integers(0, 2**31, BANDS * ROWS_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = np.random.default_rng(2).integers(0, 2**32, BANDS * ROWS_PER_BAND, dtype=np.uint32)


def _starts(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(owner, prepend=-1))


def _minima(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One row per text with shingles: the least value of each universal hash function."""
    folded, starts = (values >> np.uint64(32)).astype(np.uint32), _starts(owner)
    return np.stack([np.minimum.reduceat(folded * a + b, starts) for a, b in zip(_A, _B)], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in flat_text.slices(batch.column("text")):
            n = end - first
            size, high, low = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            bands, signatures = np.zeros((n, BANDS), np.uint64), np.zeros((n, BANDS * ROWS_PER_BAND), np.uint8)
            values, owner = flat_text.shingles(data, bounds, width)
            if len(values):
                starts = _starts(owner)
                has = owner[starts]
                size[has] = np.diff(np.append(starts, len(values)))
                high[has] = np.add.reduceat(flat_text.mix(values), starts)
                low[has] = np.add.reduceat(flat_text.mix(values ^ np.uint64(0x5BF03635)), starts)
                minima = _minima(values, owner)
                signatures[has] = minima.astype(np.uint8)
                band = np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS_PER_BAND):
                    band = flat_text.mix(band + np.uint64(31) * minima[:, i::ROWS_PER_BAND].astype(np.uint64) + np.uint64(i))
                bands[has] = band
            yield pa.record_batch({
                "id": batch.column("id").slice(first, n),
                "n_shingles": size, "high": high.view(np.int64), "low": low.view(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
            })


def _links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the texts of each gathering, as many as join its parts."""
    for table in flat_text.whole_groups(batches, "gathering", 4 << 20):
        table = table.combine_chunks()
        group = table.column("gathering").to_numpy()
        ids = table.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets: list[np.ndarray] = []
        for first, end, data, bounds in flat_text.slices(table.column("text").chunk(0)):
            values, owner = flat_text.shingles(data, bounds, width)
            sets += np.split(values, np.searchsorted(owner, np.arange(1, end - first)))
        left, right = [], []
        edges = np.append(_starts(np.unique(group, return_inverse=True)[1]), len(ids))
        for low, high in zip(edges[:-1], edges[1:]):
            for a, b in _joined(sets[low:high], signatures[low:high], percent):
                if ids[low + a] != ids[low + b]:
                    left.append(ids[low + a])
                    right.append(ids[low + b])
        yield pa.record_batch({"u": pa.array(left, pa.int64()), "v": pa.array(right, pa.int64())})


def _joined(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets as all links would, found by searching on from each set reached."""
    sizes = np.array([len(s) for s in sets])
    # Signatures of that many minima stray by less than a quarter from the similarity they estimate.
    least = (percent / 100 - 0.25) * signatures.shape[1]
    open_ = np.arange(len(sets))
    while len(open_):
        reached, open_ = [int(open_[0])], open_[1:]
        while reached and len(open_):
            x = reached.pop()
            small, large = np.minimum(sizes[x], sizes[open_]), np.maximum(sizes[x], sizes[open_])
            likely = (100 * small >= percent * large) & ((signatures[open_] == signatures[x]).sum(axis=1) >= least)
            near = np.zeros(len(open_), bool)
            for i in np.flatnonzero(likely):
                y = sets[open_[i]]
                at = np.minimum(np.searchsorted(sets[x], y), sizes[x] - 1)
                both = int((sets[x][at] == y).sum())
                near[i] = 100 * both >= percent * (sizes[x] + len(y) - both)
            for y in open_[near]:
                yield x, int(y)
            reached += open_[near].tolist()
            open_ = open_[~near]


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of the links ``u``, ``v``.

    Large stars and small stars alternate until the links no longer change; each round is stored.
    """
    ordered = lambda df: df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    stars = stored(ordered(links), "stars")
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = ordered(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(ordered(small.unionByName(least.withColumnRenamed("m", "v"))), "stars")
        before, now = now, state(stars)
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts link when ``percent`` or more of their joint ``width``-word shingles are shared;
    ``component_id`` is the smallest id within reach and ``kept`` marks that document. A text
    without words links with nothing. Rows with the same id count as linked. A row without an id
    is its own component, null, and stays. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        lambda batches: _sketch(batches, width),
        "id long, n_shingles long, high long, low long, bands array<long>, signature binary"), "sketches")
    filled = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    equal = filled.groupBy("high", "low").agg(F.min("id").alias("first_id"))
    nodes = filled.join(equal, ["high", "low"]).filter("id = first_id")

    bands = nodes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("other")).filter("hub <> other")
    members = bands.join(shared, "band").select("hub", "id", "n_shingles").distinct()
    members = stored(members, "members")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "hub").select("id", F.explode(_block_pairs()).alias("gathering"))
    signed = nodes.select("id", "signature").dropDuplicates(["id"])
    pairs = placed.join(signed, "id").join(texts.filter("text IS NOT NULL"), "id")
    links = pairs.repartition("gathering").sortWithinPartitions("gathering").mapInArrow(
        lambda batches: _links(batches, width, percent), "u long, v long")

    component = connected_components(links)
    first = sketches.join(equal, ["high", "low"], "left").join(component, F.col("first_id") == component.id, "left")
    found = F.coalesce("component", F.when(F.col("n_shingles") > 0, F.col("first_id")), sketches.id)
    return first.select(
        sketches.id.alias(id_col), "n_shingles", F.when(sketches.id.isNotNull(), found).alias("component_id"),
        sketches.id.eqNullSafe(F.when(sketches.id.isNotNull(), found)).alias("kept"))


def _block_pairs() -> Column:
    """Hashes of the pairs of blocks of its hub in which a member is compared; every two members meet in one."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    return F.transform(others, lambda other: F.xxhash64("hub", F.least(own, other), F.greatest(own, other)))
