"""Lines that many documents share.

Two Bloom filters go over the corpus first: one of the lines seen once, one of those seen again.
Only lines that the second filter suspects are shuffled, counted exactly and dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.llm.seen_filter import Seen, seen
from eventlens.llm.stored import stored
from eventlens.session import checkpointed, ship_package


def _line_keys(data: np.ndarray, bounds: np.ndarray, least_chars: int) -> tuple[np.ndarray, ...]:
    """Each distinct key of each text: its hash, the text's number, and a place where it stands."""
    breaks = np.union1d(np.flatnonzero(data == ord("\n")), bounds[1:-1] - 0.5)
    start = np.concatenate([[0], np.floor(breaks).astype(np.int64) + 1])
    end = np.concatenate([np.ceil(breaks).astype(np.int64), [len(data)]])
    solid = np.flatnonzero(~flat_text.IS_SPACE[data])
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end) - 1
    filled = first <= last
    start, end = solid[first[filled]], solid[last[filled]] + 1
    characters = np.cumsum((data & 0xC0) != 0x80)
    long = characters[end - 1] - characters[start] + 1 >= least_chars
    start, end = start[long], end[long]
    key, text = flat_text.range_hasher(flat_text.lower_ascii(data))(start, end), np.searchsorted(bounds, start, "right") - 1
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)]
    return key[new].view(np.int64), text[new], start[order][new], end[order][new]


def _hashes(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, bounds in flat_text.slices(batch.column("text")):
            yield pa.record_batch({"hash": _line_keys(data, bounds, least_chars)[0]})


def _suspects(batches: Iterator[pa.RecordBatch], least_chars: int, seen_again: Seen) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, bounds in flat_text.slices(batch.column("text")):
            key, text, start, end = _line_keys(data, bounds, least_chars)
            hit = seen_again.has(key)
            lower, rows = flat_text.lower_ascii(data).tobytes(), pa.array(first + text[hit])
            yield pa.record_batch({
                **{c: batch.column(c).take(rows) for c in ("row", "text_hash", "id")},
                "key": pa.array([lower[a:b].decode() for a, b in zip(start[hit], end[hit])], pa.string())})


def _drop(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    lower = bytes(range(256)).lower()
    for batch in (b.slice(low, 500) for b in batches for low in range(0, b.num_rows, 500)):
        lines, dropped, kept = [], [], []
        for text, keys, own in zip(*(batch.column(c).to_pylist() for c in ("text", "keys", "own"))):
            rows = text.split("\n")
            frequent, spared = set(keys or ()), set((own or ()) if keep_first else ())
            left = []
            for row in rows if frequent else ():
                key = row.strip(" \t\n\x0b\x0c\r").encode().translate(lower).decode()
                if key in spared:
                    spared.remove(key)
                elif key in frequent:
                    continue
                left.append(row)
            left = left if frequent else rows
            lines.append(len(rows))
            dropped.append(len(rows) - len(left))
            kept.append("\n".join(left))
        yield pa.record_batch({
            "id": batch.column("id"), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
            "kept": pa.array(kept, pa.string())})


def without_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 2, least_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_lines``, ``n_dropped`` and the text ``kept``.

    Lines are compared without surrounding ASCII white space and with A-Z in lower case. Those of
    ``least_chars`` characters or more that stand in ``least_docs`` documents or more go, every one
    of them, or all but the first in the document with the smallest id under ``keep_first``. A null
    or empty text has one empty line. Each row is a document of its own, also where ids are null
    or repeat; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Equal rows lose equal lines, so an id with its text's hash is key enough.
    row = [F.coalesce("id", F.lit(0)).alias("row"), F.xxhash64("text").alias("text_hash")]
    hashes = checkpointed(texts.select("text").mapInArrow(lambda batches: _hashes(batches, least_chars), "hash long"), "line-hashes")
    seen_again = seen(hashes, again=True)
    suspects = stored(texts.select("text", "id", *row).mapInArrow(
        lambda batches: _suspects(batches, least_chars, seen_again), "row long, text_hash long, id long, key string"), "suspect-lines")
    frequent = suspects.groupBy("key").agg(F.count("*").alias("docs"), F.min("id").alias("first_id")).filter(F.col("docs") >= least_docs)
    found = suspects.join(frequent, "key").groupBy("row", "text_hash").agg(
        F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("id") == F.col("first_id"), F.col("key"))).alias("own"))
    return texts.select("id", "text", *row).join(found, ["row", "text_hash"], "left").select("id", "text", "keys", "own").mapInArrow(
        lambda batches: _drop(batches, keep_first), "id long, n_lines long, n_dropped long, kept string").withColumnRenamed("id", id_col)
