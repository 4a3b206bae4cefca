"""Rules, mix, scores, archives, token files and packing over odd rows."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import warc
from eventlens.llm.jobs import alternating_weights
from eventlens.llm.packing import best_fit, pack_documents
from eventlens.llm.quality_rules import judge_quality
from eventlens.llm.source_mix import mix_sources, word_count
from eventlens.llm.token_files import EliasFano, TokenFile, read_tokens, write_tokens
from eventlens.llm.toxicity import BlockMaxIndex, score_toxicity, train
from tests.llm.conftest import prose, table


def test_quality_rules_are_learned(spark):
    noisy = lambda text: " ".join(w + "###" for w in text.split(" "))
    rows = [(i, noisy(prose(i, 80)) if i % 4 == 0 else prose(i, 80), None) for i in range(400)] + [(900, None, None), (901, "word " * 60, None), (None, "", None)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(table(spark, rows), labels).collect()}
    assert all(got[i].kept == (i % 4 != 0) for i in range(200, 400))
    assert got[900].base_failed and got[900].n_words == 0 and got[901].n_repeat_words == 60 and got[None].base_failed
    empty = judge_quality(table(spark, []), labels.limit(0))
    assert empty.count() == 0


def test_mix_meets_its_targets(spark, odd_rows):
    docs = table(spark, odd_rows)
    schedule, taken = mix_sources(docs, alternating_weights(docs))
    rows = taken.collect()
    assert len(rows) == len(odd_rows) and all(r.taken <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    by_target = defaultdict(int)
    for r in rows:
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(t - n) <= 1 and t <= 2 * s for (s, t), n in by_target.items())
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * total)
    assert schedule.filter("first_word >= end_word").isEmpty()
    none = table(spark, [])
    assert mix_sources(none, alternating_weights(none))[1].count() == 0


def test_index_finds_the_nearest_examples():
    rnd = np.random.default_rng(3)
    dense = rnd.random((500, 40)) * (rnd.random((500, 40)) < 0.1)
    example, term = np.nonzero(dense)
    index = BlockMaxIndex(example, term, dense[example, term], 40, 500)
    for row in dense[:100]:
        own = np.flatnonzero(row)
        near = index.nearest(own, row[own], 7)
        cosines = dense @ row
        want = [i for i in np.lexsort((np.arange(500), -cosines.round(12))) if cosines[i] > 0][:7]
        assert near.examples.tolist() == want


def test_toxic_texts_score_higher(spark):
    # Made-up insults; a third of the texts has one.
    rows = [(i, prose(i, 60) + (f" {random.Random(i).choice(['vilehead', 'VILEhearted', 'grimlout'])}" if i % 3 == 0 else ""), None) for i in range(600)]
    docs = table(spark, rows + [(None, None, None), (700, "", None)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, train(docs, labels)).collect()
    held_out = [(r.doc_id % 3 == 0) == (r.score >= 0.5) for r in got if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean(held_out) > 0.97 and len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    none = table(spark, [])
    assert score_toxicity(none, train(none, labels.limit(0))).count() == 0


def test_rare_insults_lead_to_their_examples(spark):
    # Made-up insults; each stands in five of 400 labelled texts.
    insults = ["vilehead", "grimlout", "sourface", "dullwit", "mudbrain", "foulmouth", "slackjaw", "ratheart"]
    insult = lambda i: insults[i // 10 % 8]
    docs = table(spark, [(i, prose(i, 60) + (f" {insult(i)}" if i % 10 == 0 else ""), None) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, train(docs, labels)).collect()}
    for i in range(400, 600, 10):
        assert set(got[i].examples[:5]) == {e for e in range(0, 400, 10) if insult(e) == insult(i)}
    right = [(got[i].score >= 0.5) == (i % 10 == 0) for i in range(400, 600)]
    assert np.mean(right[::10]) > 0.9 and np.mean(right) > 0.9


@pytest.mark.parametrize("split", [50, 4096])
def test_archives_read_back(spark, tmp_path, split):
    pages = [(1, "http://a/ b\n", "text"), (2, None, "text"), (3, "u", None), (4, "u", ""), (None, "u", "text"), (5, "u", "\r\n\r\nWARC/1.1" + prose(1, 9000))]
    folder = str(tmp_path / "warc")
    archives = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = warc.read_warc(spark, archives, folder, split_bytes=split).collect()
    found = {r.id: (r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in got}
    assert len(got) == 6 and found == {
        1: ("revisit", 2, 4, None), 2: ("response", None, 4, "text"), None: ("response", None, 4, "text"), 3: ("revisit", 4, 0, None),
        4: ("response", None, 0, ""), 5: ("response", None, len(pages[5][2].encode()), pages[5][2])}
    assert {r.payload_digest for r in got if r.id in (1, 2)} == {warc.payload_digest(b"text")}


def test_archives_from_elsewhere(spark, tmp_path):
    # Made-up records as other crawlers write them: no digest, no length in the HTTP header, chunks.
    def record(kind, head, block):
        lines = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(lines.encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response\r\n"
    data = b"".join([
        record("warcinfo", "Content-Type: application/warc-fields\r\n", b"software: x\r\n"),
        record("request", "Content-Type: application/http; msgtype=request\r\n", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        record("response", http + "WARC-Target-URI: http://a/\r\n", b"HTTP/1.1 200 OK\r\n\r\nbody"),
        record("response", http, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\none\r\n2\r\n t\r\n0\r\n\r\n"),
        record("revisit", http, b"HTTP/1.1 304 Not Modified\r\n\r\n")])
    (tmp_path / "a.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([("a.warc.gz", len(data))], "path string, bytes long")
    got = warc.read_warc(spark, archives, str(tmp_path), split_bytes=100)
    assert Counter((r.record_type, r.url, None if r.payload is None else bytes(r.payload), r.payload_bytes) for r in got.collect()) == Counter([
        ("request", None, b"", 0), ("response", None, b"one t", 5), ("response", "http://a/", b"body", 4), ("revisit", None, None, None),
        ("warcinfo", None, b"software: x\r\n", 13)])
    assert got.rdd.getNumPartitions() > 4  # the ranges are read by tasks of their own


def test_elias_fano_round_trip():
    rnd = np.random.default_rng(1)
    for top, n in ((1, 5), (10**6, 3000), (2**62, 100), (50, 4000)):
        values = np.sort(rnd.integers(0, top, n).astype(np.uint64))
        coded, size = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        assert size == len(coded.to_bytes()) and (coded.all() == values).all()
        assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files(spark, tmp_path, odd_rows, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json" if by_word else "byte_bpe_50k.json")
    odd_rows = odd_rows + [(30, "The<|endoftext|>END <|startoftext|> ÀB A\u0301b İx don't", "a")]
    rows = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in odd_rows))
    encoded = [x.ids + [1] for x in Tokenizer.from_file(path).encode_batch([t for _, t in rows], add_special_tokens=False)]
    folder = str(tmp_path / "tokens")
    shards = write_tokens(table(spark, odd_rows), folder, path, end_id=1, by_word=by_word)
    got = sorted(read_tokens(shards, folder).collect(), key=lambda r: r.start)
    assert [r.id if r.id is not None else -1 for r in got] == [i for i, _ in rows]
    assert [zlib.crc32(r.tokens) for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in encoded]
    assert [r.start for r in got] == (np.cumsum([0, *map(len, encoded)])[:-1]).tolist()
    assert read_tokens(shards.union(shards), folder).rdd.getNumPartitions() == 2 * shards.count()  # a task for each file
    first = shards.orderBy("shard").first()
    assert TokenFile(f"{folder}/{first.path}").tokens(0).tolist() == encoded[0]


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 6 and 5 open two sequences of 10; 4 fits the first exactly, but shares its cluster there.
    assert best_fit([(6, 0, 0), (5, 0, 1), (4, 0, 0)], 10, [9]) == [(0, 0), (1, 0), (1, 5)]
    assert best_fit([(6, 0, 0), (5, 0, 1), (4, 0, 2)], 10, [9]) == [(0, 0), (1, 0), (0, 6)]
    assert best_fit([(6, 0, 0), (4, 0, 1)], 10, [1]) == [(0, 0), (1, 0)]


def test_packing_places_every_word_once(spark, odd_rows):
    got = pack_documents(table(spark, odd_rows), word_count(F.col("text")), F.xxhash64("text"), capacity=100).collect()
    words = Counter()
    rooms = defaultdict(list)
    for r in got:
        words[r.doc_id] += r.n_words
        if r.sequence_id is not None:
            rooms[r.sequence_id].append((r.offset, r.n_words))
    want = Counter()
    for i, text, _ in odd_rows:
        want[i] += len((text or "").split())
    assert words == want
    for parts in rooms.values():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert ends[-1] <= 100 and [o for o, _ in sorted(parts)] == ends[:-1]
    assert pack_documents(table(spark, []), word_count(F.col("text")), F.xxhash64("text")).count() == 0
