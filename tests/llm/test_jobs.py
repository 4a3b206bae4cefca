"""Every corpus job over a whole sample folder against a plain Python version, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm import jobs

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def result(job, spark, folder, columns):
    """The rows of a job by their first column."""
    rows = job(spark, folder).select(columns.split()).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, folder, texts, width=400):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(b[at : at + width]) for b in data.values() for at in range(len(b) - width + 1))
    want = {}
    for i, b in data.items():
        ends = np.zeros(len(b) + 1, int)
        for at in range(len(b) - width + 1):
            if seen[hash(b[at : at + width])] > 1:
                ends[at] += 1
                ends[at + width] -= 1
        gone = np.cumsum(ends)[:-1] > 0
        spans = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))) if len(b) else 0
        want[i] = (len(b), int(gone.sum()), spans, sha(np.frombuffer(b, np.uint8)[~gone].tobytes()))
    assert any(row[1] for row in want.values())
    assert result(jobs.repeated_passages, spark, folder, "doc_id n_bytes n_removed n_spans kept_sha256") == want


def test_source_mix(spark, folder, texts):
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(WORD.findall(t)) for i, t in texts.items()}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        share = (1.5 * sum(size.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * total[s]}
        target |= {s: 2.0 * total[s] for s in full} if full else {s: weight[s] * share for s in free}
        free = free - full if full else set()
    got = result(jobs.source_mix, spark, folder, "doc_id size source_size target taken")
    assert got.keys() == texts.keys()
    taken = Counter()
    for i, (own, whole, aim, words) in got.items():
        assert (own, whole) == (size[i], total[source[i]]) and aim == pytest.approx(target[source[i]]) and words <= 2 * own
        taken[source[i]] += words
    assert all(taken[s] == pytest.approx(target[s], rel=0.01, abs=5) for s in names)


def test_toxic_documents(spark, folder, texts):
    got = result(jobs.toxic_documents, spark, folder, "doc_id held_out score predicted")
    assert got.keys() == texts.keys()
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(WORD.findall(t))].append((-len(t), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], sha(k.encode())) for k, g in groups.items() for _, i in g}
    assert result(jobs.exact_duplicate_documents, spark, folder, "doc_id keep_id group_size kept text_sha256") == want


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    largest = {}
    for i in sorted(pages):
        largest[pages[i]] = i
    want = {}
    for i, b in pages.items():
        digest = base64.b32encode(hashlib.sha1(b).digest()).decode()
        want[i] = (len(b), digest, "response", None) if largest[b] == i else (len(b), digest, "revisit", largest[b])
    assert result(jobs.page_archives, spark, folder, "page_id payload_bytes payload_digest record_type refers_to") == want


def test_token_files(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = {}, 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert result(jobs.tokenized_documents, spark, folder, "doc_id start n_tokens ids_crc32") == want


def test_near_duplicates(spark, folder, texts):
    sets, holders = {}, defaultdict(list)
    for i in sorted(texts):
        words = WORD.findall(texts[i].translate(LOWER))
        sets[i] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
        for s in sets[i]:
            holders[s].append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for s in own for j in holders[s] if j > i).items():
            if 100 * both >= 85 * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    want = {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert result(jobs.near_duplicate_documents, spark, folder, "doc_id n_shingles component_id kept") == want


def test_shared_lines(spark, folder, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    docs = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")})
    want = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [line for line in lines if not key(line) or docs[key(line)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept).encode()))
    assert any(row[1] for row in want.values())
    assert result(jobs.shared_lines, spark, folder, "doc_id n_lines n_dropped kept_sha256") == want


def test_document_quality(spark, folder, texts):
    want = {}
    for i, t in texts.items():
        words, lines = WORD.findall(t), [line for line in t.split("\n") if WORD.search(line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({at + n for at, w in enumerate(windows) if often[w] > 1 for n in range(3)})
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), repeated,
                   len(words) < 50 or 100 * repeated > 50 * len(words))
    got = result(jobs.document_quality, spark, folder, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert {i: row[:-1] for i, row in got.items()} == want
    assert not any(failed and kept for *_, failed, kept in got.values())


def test_packed_documents(spark, folder, texts):
    assert {r.doc_id for r in jobs.packed_documents(spark, folder).select("doc_id").distinct().collect()} >= {i for i, t in texts.items() if WORD.search(t)}
