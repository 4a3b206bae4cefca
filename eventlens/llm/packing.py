"""Training sequences of fixed length, filled by best fit without similar neighbours.

Documents are dealt out to groups of bounded size, and each group is packed on its own. Its open
sequences are ordered by the room they have left. A piece of text goes where it leaves least room,
unless that sequence already has a text of the same duplicate cluster or enough of the same source:
then the search goes on to the next roomier one, and opens a new sequence at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.llm.stored import stored
from eventlens.session import ship_package

GROUP_WORDS = 4_000_000


def best_fit(pieces: list[tuple[int, int, int]], capacity: int, source_limits: list[int]) -> list[tuple[int, int]]:
    """Sequence and offset of each piece, given as (length, source number, cluster number).

    Longest pieces come first. ``source_limits`` has how many pieces of each source a sequence may hold.
    """
    masks, bit = [], 0
    for limit in source_limits:
        masks.append(((1 << limit) - 1) << bit)
        bit += limit
    open_: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    out: list[tuple[int, int]] = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        length, source, cluster = pieces[i]
        mask, own = masks[source], 1 << cluster
        at = bisect_left(open_, (length, -1))
        while at < len(open_) and (clusters[open_[at][1]] & own or sources[open_[at][1]] & mask == mask):
            at += 1
        if at < len(open_):
            room, sequence = open_.pop(at)
        else:
            room, sequence = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        free = mask & ~sources[sequence]
        sources[sequence] |= free & -free
        clusters[sequence] |= own
        out[i] = (sequence, capacity - room)
        if room > length:
            insort(open_, (room - length, sequence))
    return out


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    for table in flat_text.whole_groups(batches, "group", 1):
        groups: dict[int, list[dict]] = defaultdict(list)
        for row in table.to_pylist():
            groups[row["group"]].append(row)
        for group, rows in groups.items():
            sources: dict[str | None, int] = {}
            clusters: dict[int, int] = {}
            counts: list[int] = []
            pieces = []
            for row in rows:
                source = sources.setdefault(row["source"], len(sources))
                counts += [0] * (source == len(counts))
                counts[source] += 1
                pieces.append((row["n_words"], source, clusters.setdefault(row["cluster"], len(clusters))))
            # Twice as many pieces of a source as an average sequence holds.
            total = sum(p[0] for p in pieces)
            limits = [-(-2 * n * capacity // total) for n in counts]
            placed = best_fit(pieces, capacity, limits)
            yield pa.record_batch({
                **{c: pa.array([r[c] for r in rows], pa.int64()) for c in ("id", "first_word", "n_words")},
                "sequence_id": pa.array([(group << 32) + s for s, _ in placed], pa.int64()),
                "offset": pa.array([o for _, o in placed], pa.int64())})


def pack_documents(
    docs: DataFrame, size: Column, cluster: Column, capacity: int = 2048, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Where each piece of each document goes: id, ``first_word``, ``n_words``, ``sequence_id``, ``offset``.

    ``size`` is a document's length and ``cluster`` what it shares with its duplicates (a long).
    Documents longer than ``capacity`` are cut into full sequences and a rest. A sequence holds no
    two pieces of the same cluster and a bounded number of the same source. Empty documents take no
    room: their sequence and offset are null. Ids and sources may be null or repeat.
    """
    ship_package(docs.sparkSession)
    # Sizes take a pass over all texts and are needed several times below.
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), size.cast("long").alias("size"), cluster.alias("cluster")), "sizes-to-pack")
    words, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = max(1, words // GROUP_WORDS, count // 10_000)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long")))
    pieces = rows.filter("size > 0").select("id", "source", "cluster", "size", starts.alias("first_word")).select(
        "id", "source", "cluster", "first_word", F.least(F.col("size") - F.col("first_word"), F.lit(capacity)).alias("n_words"),
        F.pmod(F.xxhash64("id", "cluster", "first_word"), F.lit(groups)).alias("group"))
    schema = "id long, first_word long, n_words long, sequence_id long, offset long"
    packed = pieces.repartition("group").sortWithinPartitions("group", F.desc("n_words"), "cluster", "id", "first_word").mapInArrow(
        lambda batches: _pack(batches, capacity), schema)
    zero = F.lit(0).cast("long")
    empty = rows.filter("size = 0").select("id", zero.alias("first_word"), zero.alias("n_words"), F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return packed.unionByName(empty).withColumnRenamed("id", id_col)
