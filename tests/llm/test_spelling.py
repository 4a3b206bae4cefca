"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventlens.llm.spelling import spelling_variants
from tests.llm.conftest import prose, table

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or len(a) == len(b) and a[same + 1 :] == b[same + 1 :])


def expected(texts, least_chars, least_count, ratio):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in runs.items() if len(w) >= least_chars and c >= least_count}
    near = {w: sorted((-n[v], v) for v in n if one_apart(w, v)) for w in n}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("least_chars, letters", [(6, "ab"), (3, "abé"), (6, "abcdeß")])
def test_spelling_variants(spark, monkeypatch, odd_rows, least_chars, letters):
    monkeypatch.setattr("eventlens.llm.spelling.FREQUENT", 4)
    # Made-up words of few letters, so that many are alike, some of them far more frequent than others.
    rnd = random.Random(least_chars)
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(least_chars - 1, least_chars + 4))) for _ in range(250)]
    texts = [" ".join(w for w in words for _ in range(1 + int(rnd.paretovariate(0.6)) % 400)) for _ in range(4)]
    texts += ["Straßen-STRAßEN straßn2straßen", "aaaaaa" * 5000, *(text for _, text, _ in odd_rows)]
    docs = table(spark, [(i, text, None) for i, text in enumerate(texts)])
    got = spelling_variants(docs, least_chars=least_chars, least_count=2, ratio=3).collect()
    want = expected(texts, least_chars, 2, 3)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    assert letters != "ab" or any(root != form for form, root, *_ in want.values() if form)


def test_no_words(spark):
    assert spelling_variants(table(spark, [])).count() == 0
    assert spelling_variants(table(spark, [(1, prose(1, 0), None), (None, None, None)])).count() == 0
