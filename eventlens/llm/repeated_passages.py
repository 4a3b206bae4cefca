"""Passages that occur more than once anywhere in a corpus, found in its Burrows-Wheeler transform.

A window of text can only repeat where its content-defined anchor (the least hash of its 64-byte
stretches) repeats. Stretches of text round equal anchors therefore meet in one task, equal ones
already merged into one with a count. There the transform and the common prefixes of the whole
collection are built column by column: each round puts one more symbol in front of every text,
reading and writing the sorted sequences from front to back. Windows are equal where the common
prefix covers them.

A symbol is a block of ``SYMBOL`` bytes, not one byte, so that a window takes a few rounds instead
of hundreds; each text enters once for every alignment of its blocks, so no position is missed.

Where an anchor is so frequent that its stretches are too much for one task, they are cut into
parts whose windows share more than the anchor, and these parts meet by all that they share. The
last parts are single windows, of which equal ones are one row, so every group gets small enough.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.llm.seen_filter import seen
from eventlens.llm.stored import stored
from eventlens.session import checkpointed, ship_package

ANCHOR = 64
SYMBOL = 80
#: Bytes of the stretches round one anchor that are sorted together; beyond it they are cut by longer anchors.
MOST_BYTES = 2 << 20
#: Parts that a stretch is cut into at most, each time that its anchor gets longer.
PARTS = 8
_CHUNK = 1 << 20

_KEY = ["anchor", "content"]


def _anchors(batches: Iterator[pa.RecordBatch], window: int, places: int) -> Iterator[pa.RecordBatch]:
    """Stretches of adjacent windows with the same anchor, with hashes of the anchor and of the stretch.

    The windows of a stretch have their anchor at up to ``places`` adjacent places. The fewer
    these are, the more bytes all windows of a stretch share; the anchor's hash covers them all.
    """
    reach = window - ANCHOR + 1
    for batch in batches:
        for first, end, data, bounds in flat_text.slices(batch.column("text")):
            whole = np.flatnonzero(np.diff(bounds) >= window)
            if not len(whole):
                continue
            hashed = flat_text.range_hasher(data)
            at = np.arange(len(data) - ANCHOR + 1)
            value = hashed(at, at + ANCHOR)
            # Of equal hashes in a window the first counts, so the position is part of the order.
            order = (value & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
            blocks = np.concatenate([order, np.full(-len(order) % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
            before = np.minimum.accumulate(blocks, axis=1).ravel()
            after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            starts = len(data) - window + 1
            least = np.minimum(after[:starts], before[reach - 1 : reach - 1 + starts])
            change = np.zeros(len(data) + 1, np.int8)
            change[bounds[whole]] += 1
            np.add.at(change, bounds[whole + 1] - window + 1, -1)
            start = np.flatnonzero(np.cumsum(change, dtype=np.int8)[:starts])
            anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            part = (anchor - start) // places
            new = np.flatnonzero(
                (np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
            windows = np.diff(np.append(new, len(start)))
            begin, anchor, part = start[new], anchor[new], part[new]
            shared = hashed(anchor - part * places, anchor + window - np.minimum((part + 1) * places, reach) + 1)
            text = np.searchsorted(bounds, begin, "right") - 1
            content = flat_text.mix(hashed(begin, begin + windows + window - 1) + (anchor - begin).astype(np.uint64))
            rows = pa.array(first + text)
            yield pa.record_batch({
                "id": batch.column("id").take(rows), "text_hash": batch.column("text_hash").take(rows),
                "copies": batch.column("copies").take(rows),
                "start": (begin - bounds[text]).astype(np.int32), "windows": windows.astype(np.int32),
                "anchor": shared.view(np.int64), "content": content.view(np.int64)})


def _insert(path: str, old: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A new file with ``values`` put into ``old`` before the places ``at``, both read and written in order."""
    with open(path, "wb") as out:
        for low in range(0, len(old), _CHUNK):
            high = min(low + _CHUNK, len(old))
            a, b = np.searchsorted(at, [low, high]) if high < len(old) else (np.searchsorted(at, low), len(at))
            np.insert(old[low:high], at[a:b] - low, values[a:b]).tofile(out)
    return np.memmap(path, old.dtype, "r+")


def _least_between(prefix: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least common prefix over ``prefix[low + 1 : high + 1]`` of each pair, low < high."""
    order = np.argsort(low)
    ranges = np.stack([low[order] + 1, high[order] + 1], axis=1).ravel()
    out = np.empty(len(low), prefix.dtype)
    out[order] = np.minimum.reduceat(np.append(prefix, prefix.dtype.type(0)), ranges)[::2]
    return out


def repeated_starts(data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, window: int, symbol: int = SYMBOL) -> np.ndarray:
    """Marks each position of ``data`` whose next ``window`` bytes occur again in these texts.

    Text i is ``data[bounds[i]:bounds[i + 1]]`` and stands for ``copies[i]`` equal ones. ``symbol``
    has to divide ``window``.
    """
    depth = window // symbol
    at = np.arange(max(0, len(data) - symbol + 1))
    name = np.unique(flat_text.range_hasher(data)(at, at + symbol), return_inverse=True)[1].astype(np.int64) + 1
    length = np.diff(bounds)
    text = np.repeat(np.arange(len(length)), symbol)
    align = np.tile(np.arange(symbol), len(length))
    first = bounds[text] + align
    head = first + np.maximum(0, (length[text] - align) // symbol) * symbol
    rank = np.zeros(len(head), np.int64)

    with tempfile.TemporaryDirectory(prefix="columns-") as folder:
        # Sorted suffixes: first symbol and rank of the rest, place in data, prefix shared with the
        # suffix before. Entry 0 is the empty suffix.
        suffix, place, prefix = np.zeros(1, np.int64), np.full(1, len(data), np.int32), np.zeros(1, np.uint8)
        turn = 0
        while True:
            head = head - symbol
            going = head >= first
            head, first, rank = head[going], first[going], rank[going]
            if not len(head):
                break
            key = name[head] << 32 | rank
            order = np.argsort(key)
            key = key[order]
            at = np.searchsorted(suffix, key, "right")
            new = at + np.arange(len(at))
            shift = np.cumsum(np.bincount(at, minlength=len(suffix) + 1))[:-1]
            files = [os.path.join(folder, f"{field}-{turn % 2}") for field in ("suffix", "place", "prefix")]
            joined = _insert(files[0], suffix, at, key)
            place = _insert(files[1], place, at, head[order].astype(np.int32))
            grown = _insert(files[2], prefix, at, np.zeros(len(at), np.uint8))

            near = np.zeros(len(joined) + 1, bool)
            near[new] = near[new + 1] = True
            touched = np.flatnonzero(near[:-1])
            above, below = joined[touched - 1], joined[touched]
            alike = np.zeros(len(touched), np.uint8)
            same = np.flatnonzero(above >> 32 == below >> 32)
            low, high = above[same] & 0xFFFFFFFF, below[same] & 0xFFFFFFFF
            alike[same] = 1
            rest = np.flatnonzero((low < high) & (suffix[low] >> 32 == suffix[high] >> 32))
            if len(rest):
                alike[same[rest]] += _least_between(prefix, low[rest], high[rest])
            grown[touched] = np.minimum(alike, depth)

            for low in range(0, len(joined), _CHUNK):
                part = joined[low : low + _CHUNK]
                part += shift[part & 0xFFFFFFFF]
            suffix, prefix = joined, grown
            rank = np.empty(len(new), np.int64)
            rank[order] = new
            turn += 1

        group = np.cumsum(prefix < depth)
        owner = np.searchsorted(bounds, place, "right") - 1
        owner[0] = 0
        total = np.bincount(group, copies[owner])
        # Shorter suffixes are no windows.
        repeated = (total[group] > 1) & (bounds[owner + 1] - place >= window)
        found = np.zeros(len(data), bool)
        found[place[repeated]] = True
        return found


def _compare(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for table in flat_text.whole_groups(batches, "anchor", 1 << 19):
        table = table.combine_chunks()
        pieces = table.column("piece").chunk(0)
        for _, _, data, bounds in flat_text.slices(pieces, 1 << 40):
            found = repeated_starts(data, bounds, table.column("copies").to_numpy(), window)
            edge = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
            low, high = edge[::2], edge[1::2]
            text = np.searchsorted(bounds, low, "right") - 1
            yield pa.record_batch({
                **{k: table.column(k).chunk(0).take(pa.array(text)) for k in _KEY},
                "low": low - bounds[text], "high": high - bounds[text] + window - 1})


def repeated_spans(texts: DataFrame, window: int, places: int | None = None) -> DataFrame:
    """Byte ranges ``low`` to ``high`` of the texts that windows found elsewhere cover.

    ``texts`` has ``id``, ``text_hash``, ``text`` and the number of ``copies`` that a row stands
    for. ``places`` says how far the anchor may move within the windows of a stretch: as far as it
    can at first, less where stretches are cut again.
    """
    most_places = window - ANCHOR + 1
    places = places or most_places
    every = checkpointed(texts.mapInArrow(
        lambda batches: _anchors(batches, window, places),
        "id long, text_hash long, copies long, start int, windows int, anchor long, content long"), "anchors")
    # Stretches that are cut again come from frequent anchors, so a filter would hold few of them back.
    found = every.filter(seen(every.select("anchor"), again=True)("anchor")) if places == most_places else every
    kinds = found.groupBy(*_KEY, "windows").agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "text_hash", "start")).alias("first"))
    anchors = kinds.groupBy("anchor").agg(F.sum("copies").alias("all"), F.sum(F.col("windows") + window).alias("bytes"))
    shared = stored(kinds.join(anchors.filter("all > 1"), "anchor").select(*_KEY, "windows", "copies", "bytes", "first.*"), "stretches")

    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + window - 1)
    needed = texts.filter(seen(shared.select("text_hash"), again=False)("text_hash")) if places == most_places else texts
    pieces = shared.join(needed.drop("copies"), ["id", "text_hash"]).select(*_KEY, "copies", "bytes", piece.alias("piece"))
    fits = F.lit(True) if places == 1 else F.col("bytes") <= MOST_BYTES
    spans = pieces.filter(fits).drop("bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _compare(batches, window), "anchor long, content long, low long, high long")
    if not shared.filter(~fits).isEmpty():
        frequent = stored(pieces.filter(~fits).select(
            F.col("anchor").alias("id"), F.col("content").alias("text_hash"), "copies", F.col("piece").alias("text")), "frequent-stretches")
        spans = spans.union(repeated_spans(frequent, window, -(-places // PARTS)))
    return found.join(spans, _KEY).select(
        "id", "text_hash", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(low, 500) for b in batches for low in range(0, b.num_rows, 500)):
        sizes, removed, spans, kept = [], [], [], []
        for text, lows, highs in zip(*(batch.column(c) for c in ("data", "lows", "highs"))):
            text, order = text.as_py(), np.argsort(lows.as_py() or [])
            low = np.array(lows.as_py() or [], np.int64)[order]
            high = np.maximum.accumulate(np.array(highs.as_py() or [], np.int64)[order])
            apart = np.flatnonzero(low[1:] > high[:-1])
            begins, ends = (low[np.append(0, apart + 1)], high[np.append(apart, -1)]) if len(low) else (low, high)
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(begins))
        yield pa.record_batch({
            "id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Every byte goes that lies in a string of ``window`` UTF-8 bytes which starts anywhere else too,
    be it in the same text. All occurrences go, the first included, and strings are judged on the
    input. A null text is empty; ids may be null or repeat; other columns are ignored. The kept
    bytes may start or end inside a character. ``window`` has to be a multiple of ``SYMBOL``.
    """
    if window % SYMBOL or window < 2 * ANCHOR:
        raise ValueError(f"window must be a multiple of {SYMBOL} and at least {2 * ANCHOR}")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Equal rows have equal results, so an id with its text's hash is key enough, also where ids are null.
    keyed = texts.select(F.coalesce("id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"), F.lit(1).cast("long").alias("copies"), "text")
    spans = stored(repeated_spans(keyed, window).groupBy("id", "text_hash").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")), "spans")
    # Joined without a filter first: that would keep a second Python process busy beside each that cuts.
    rows = texts.select(
        F.col("id").alias("own_id"), F.coalesce("id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("data"))
    return rows.join(spans, ["id", "text_hash"], "left").select(F.col("own_id").alias("id"), "data", "lows", "highs").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
