"""Duplicate texts, passages and lines against plain Python over odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlens.llm.exact_dedup import exact_duplicates
from eventlens.llm.line_dedup import without_shared_lines
from eventlens.llm.near_dedup import connected_components, near_duplicates
from eventlens.llm.repeated_passages import repeated_spans, repeated_starts, without_repeated_passages
from tests.llm.conftest import prose, table

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_exact_duplicates(spark, odd_rows):
    groups = defaultdict(list)
    for i, text, _ in odd_rows:
        groups[(text or "").translate(str.maketrans("", "", SPACES))].append((-len(text or ""), i is None, i))
    want = Counter((i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    got = exact_duplicates(table(spark, odd_rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_frequent_copies_are_split_and_merged(spark):
    rows = [(i, "the same" + " " * (i % 3), None) for i in range(400)] + [(1000, "another", None)]
    got = exact_duplicates(table(spark, rows)).collect()
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id < 1000} == {(2, 400)}
    assert [r.doc_id for r in got if r.kept and r.doc_id < 1000] == [2]


def removed(texts, window):
    """Bytes of each text inside a window that starts elsewhere too."""
    count = Counter(t[p : p + window] for t in texts for p in range(len(t) - window + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - window + 1):
            if count[text[p : p + window]] > 1:
                gone[p : p + window] = True
        yield text, gone


def test_repeated_passages(spark, odd_rows):
    texts = [(t or "").encode() for _, t, _ in odd_rows]
    want = Counter((len(t), int(g.sum()), bytes(np.frombuffer(t, np.uint8)[~g])) for t, g in removed(texts, 400))
    got = without_repeated_passages(table(spark, odd_rows)).collect()
    assert Counter((r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want


@pytest.mark.parametrize("most_bytes", [0, 5000])
def test_frequent_passages_are_cut_until_they_fit(spark, monkeypatch, odd_rows, most_bytes):
    """One passage in many texts, each time between others, with a limit that its stretches exceed."""
    passage = prose(2, 90)
    texts = [(t or "").encode() for _, t, _ in odd_rows if len(t or "") < 9000]
    texts += [(prose(100 + i, 70) + passage + prose(200 + i, 70 * (i % 3))).encode() for i in range(25)]
    rows = spark.createDataFrame([(i, i, 1, t.decode()) for i, t in enumerate(texts)], "id long, text_hash long, copies long, text string")
    monkeypatch.setattr("eventlens.llm.repeated_passages.MOST_BYTES", most_bytes)
    cover = [np.zeros(len(t), bool) for t in texts]
    for r in repeated_spans(rows, 400).collect():
        cover[r.id][r.low : r.high] = True
    assert [c.tolist() for c in cover] == [g.tolist() for _, g in removed(texts, 400)]


@pytest.mark.parametrize("symbol", [4, 10, 20])
def test_columns_find_every_repeated_window(symbol):
    rnd = np.random.default_rng(symbol)
    texts = [bytes(rnd.choice([97, 98], rnd.integers(0, 90)).astype(np.uint8)) for _ in range(30)] + [b"ab" * 40]
    bounds = np.cumsum([0, *map(len, texts)])
    found = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), bounds, np.ones(len(texts), np.int64), 20, symbol)
    count = Counter(t[p : p + 20] for t in texts for p in range(len(t) - 19))
    want = [p + 20 <= len(t) and count[t[p : p + 20]] > 1 for t in texts for p in range(len(t))]
    assert found.tolist() == want


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, odd_rows, keep_first):
    rows = [r for r in odd_rows if r[0] is not None][:-1]
    key = lambda line: line.strip(SPACES).translate(LOWER)
    docs = defaultdict(list)
    for i, text, _ in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {""}:
            docs[k].append(i)
    want = {}
    for i, text, _ in rows:
        lines, spared, kept = (text or "").split("\n"), set(), []
        for line in lines:
            k = key(line)
            first = keep_first and len(docs[k]) > 1 and min(docs[k]) == i and k not in spared
            if len(docs[k]) < 2 or first:
                kept.append(line)
                spared.add(k)
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = without_shared_lines(table(spark, rows), least_docs=2, keep_first=keep_first).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == want


def test_near_duplicates(spark, odd_rows):
    copies = []
    for i in range(60):  # a chain in which distant members no longer resemble each other
        words = prose(50, 200).split(" ")
        words[: 3 * i] = prose(60, 200).split(" ")[: 3 * i]
        copies.append((100 + i, " ".join(words), "a"))
    rows = [r for r in odd_rows if r[0] is not None][:-1] + copies

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()

    sets = {i: shingles(t) for i, t, _ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(table(spark, rows), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 50)] + [(200, 100)], "u long, v long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {200: 100}


@pytest.mark.parametrize("job", [exact_duplicates, without_repeated_passages, without_shared_lines, near_duplicates])
def test_empty_table(spark, job):
    assert job(table(spark, [])).count() == 0
