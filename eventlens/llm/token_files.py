"""Token ids on disk: one array of ids per file, with document boundaries in Elias-Fano coding.

A boundary costs about two bits more than the logarithm of the mean document length, whatever the
size of the corpus, and any one is found without reading the others. The ascending document ids are
coded the same way. Layout: token ids, the two coded sequences, and a footer that says where they are.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.remote_files import locate
from eventlens.session import checkpointed, ship_package

_FOOTER = struct.Struct("<8sQQqQB")  # name, documents, ids, first document id, documents without id, bytes per id
_NAME = b"tokens01"
_HEAD = struct.Struct("<QQB")  # values, bytes of the upper part, lower bits
_SAMPLE = 64
_CACHED_WORDS = 600_000
_WORDS_TOGETHER = 200
_LOWER = bytes(range(256)).lower()


class EliasFano:
    """Ascending non-negative integers: the lower bits as they are, the upper ones as gaps in unary."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.unpackbits(high, bitorder="little").reshape(-1, 8 * _SAMPLE).sum(axis=1)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """``values``, which must ascend; repeats are allowed."""
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        size = -(-((top >> low_bits) + len(values) + 1) // (8 * _SAMPLE)) * 8 * _SAMPLE
        high = np.zeros(size, np.uint8)
        high[places] = 1
        return cls(len(values), low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The value at place ``i``; looks at one block of the upper part only."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[block * _SAMPLE : (block + 1) * _SAMPLE], bitorder="little"))
        upper = block * 8 * _SAMPLE + int(ones[i - self.before[block]]) - i
        at = i * self.low_bits
        part = int.from_bytes(self.low[at // 8 : (at + self.low_bits) // 8 + 1].tobytes(), "little")
        return upper << self.low_bits | (part >> at % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (upper.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, len(self.high), self.low_bits) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and the bytes it takes."""
        count, high, low_bits = _HEAD.unpack_from(data)
        low = -(-count * low_bits // 8)
        body = np.frombuffer(data, np.uint8, high + low, _HEAD.size)
        return cls(count, low_bits, body[high:], body[:high]), _HEAD.size + high + low


def _keeps_lower_ascii(normalizer: dict | None) -> bool:
    """Whether a tokenizer's normalizer leaves ASCII words in lower case as they are."""
    steps = [normalizer or {"type": "NFC"}]
    while any(step["type"] == "Sequence" for step in steps):
        steps = [inner for step in steps for inner in step.get("normalizers", [step])]
    return all(step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase") or step.get("pattern") == {"Regex": r"\s+"} for step in steps)


class _Encoder:
    """Ids of texts as bytes. ``by_word`` encodes every word once, which is right for tokenizers that drop white space."""

    def __init__(self, tokenizer: str, by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.cache: dict[str, bytes] = {}
        # A special token cuts a text before anything else is done to it, so it keeps words apart.
        special = [(i, token.content) for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special and not token.normalized]
        self.gap_id, self.gap = special[-1] if special else (-1, "")
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.bare = Tokenizer.from_str(tokenizer)
        if _keeps_lower_ascii(json.loads(tokenizer)["normalizer"]):
            self.bare.normalizer = None

    def _encode(self, texts: list[str], bare: bool = False) -> list[np.ndarray]:
        tokenizer = self.bare if bare else self.tokenizer
        return [np.array(x.ids, f"<u{self.width}") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of new ``words`` into the cache; many are encoded as one text."""
        kinds: tuple[list[str], ...] = [], [], []
        for word in words:
            kinds[2 if not self.gap or self.gap in word else self.lowers and word.isascii() and word.isprintable()].append(word)
        self.cache.update(zip(kinds[2], (ids.tobytes() for ids in self._encode(kinds[2]))))
        for bare, together in enumerate(kinds[:2]):
            parts = [together[low : low + _WORDS_TOGETHER] for low in range(0, len(together), _WORDS_TOGETHER)]
            for part, ids in zip(parts, self._encode([self.gap.join(part) for part in parts], bool(bare))):
                data, at = ids.tobytes(), np.flatnonzero(ids == self.gap_id) * self.width
                self.cache.update(zip(part, (data[a:b] for a, b in zip([0, *(at + self.width).tolist()], [*at.tolist(), len(data)]))))

    def __call__(self, texts: list[str], end_id: int) -> Iterator[bytes]:
        end = end_id.to_bytes(self.width, "little")
        if not self.by_word:
            yield from (x.tobytes() + end for x in self._encode(texts))
            return
        if self.lowers:  # then words that differ in case only are one word
            texts = [text.encode().translate(_LOWER).decode() for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        self._learn(list(set().union(*split).difference(self.cache)))
        for words in split:
            yield b"".join(map(self.cache.__getitem__, words)) + end


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, by_word: bool) -> _Encoder:
    """The encoder of this process, which later tasks use again with the words it knows."""
    return _Encoder(tokenizer, by_word)


def _write(batches: Iterator[pa.RecordBatch], folder: str, encoder: _Encoder, end_id: int) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    name = f"{context.partitionId():06d}-{context.taskAttemptId()}.tokens"
    files, path = locate(f"{folder}/{name}")
    ids: list[np.ndarray] = []
    ends: list[np.ndarray] = []
    size = nulls = 0
    with files.open_output_stream(path, compression=None) as out:
        for batch in batches:
            column = batch.column("id")
            nulls += column.null_count
            ids.append(column.drop_null().to_numpy())
            lengths = []
            for low in range(0, batch.num_rows, 256):
                for data in encoder(batch.column("text").slice(low, 256).to_pylist(), end_id):
                    out.write(data)
                    lengths.append(len(data) // encoder.width)
            ends.append(size + np.cumsum(lengths, dtype=np.int64))
            size = int(ends[-1][-1]) if lengths else size
        own = np.concatenate([*ids, np.zeros(0, np.int64)])
        first = int(own[0]) if len(own) else 0
        bounds = EliasFano.of(np.concatenate([[0], *ends])).to_bytes()
        out.write(bounds + EliasFano.of(own.view(np.uint64) - np.uint64(first % 2**64)).to_bytes())
        out.write(_FOOTER.pack(_NAME, len(own) + nulls, size, first, nulls, encoder.width))
    yield pa.record_batch({"shard": pa.array([context.partitionId()], pa.int64()), "path": [name], "ids": pa.array([size], pa.int64())})


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts into files in ``folder``, in ascending order of ids; returns their list.

    Each document ends with ``end_id``. A null text is empty, a null id comes first, and documents
    with the same id stand in the order of their texts. ``by_word`` is faster and only right for
    tokenizers that drop white space. The list has each file's ``start``, the ids in files before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files, path = locate(folder)
    files.create_dir(path)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id"), "text")
    shards = checkpointed(ordered.mapInArrow(
        lambda batches: _write(batches, folder, _encoder(tokenizer.value, by_word), end_id), "shard long, path string, ids long"), "token-files")
    return shards.withColumn("start", F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))


class TokenFile:
    """One file of ``write_tokens``, opened for reading."""

    def __init__(self, path: str) -> None:
        files, name = locate(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        name, self.docs, self.size, first, nulls, self.width = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if name != _NAME:
            raise ValueError(f"{path} is no token file")
        index = self.file.read_at(size - _FOOTER.size - self.size * self.width, self.size * self.width)
        self.bounds, used = EliasFano.from_bytes(index)
        self._ids, self._first, self._nulls = EliasFano.from_bytes(index[used:])[0], first, nulls

    def tokens(self, i: int, end: int | None = None) -> np.ndarray:
        """Ids of document ``i``, or of those from ``i`` to before ``end``."""
        low, high = self.bounds.select(i), self.bounds.select(i + 1 if end is None else end)
        return np.frombuffer(self.file.read_at((high - low) * self.width, low * self.width), f"<u{self.width}")

    def doc_ids(self) -> pa.Array:
        known = (self._ids.all() + np.uint64(self._first % 2**64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self._nulls, pa.int64()), pa.array(known)])


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            file = TokenFile(f"{folder}/{shard['path']}")
            bounds, ids = file.bounds.all().astype(np.int64), file.doc_ids()
            for low in range(0, file.docs, 1000):
                high = min(low + 1000, file.docs)
                data = memoryview(file.tokens(low, high).astype("<u4").tobytes())
                at = (bounds[low : high + 1] - bounds[low]) * 4
                yield pa.record_batch({
                    "id": ids.slice(low, high - low), "start": shard["start"] + bounds[low:high], "n_tokens": np.diff(bounds[low : high + 1]),
                    "tokens": pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())})


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """Per document of the files listed in ``shards``: ``id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before it; ``tokens`` are little-endian 32-bit integers.
    """
    ship_package(shards.sparkSession)
    # Dealt out by number: a few rows dealt by key would end up in one task.
    return shards.repartition(max(1, shards.count())).mapInArrow(lambda batches: _read(batches, folder), "id long, start long, n_tokens long, tokens binary")
