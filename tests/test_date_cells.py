"""The date-cell parser against a plain-Python statement of the rule, on generated cells."""

from __future__ import annotations

import random
import re
from datetime import datetime

from eventlens.functions.dates import parse_date_cell
from eventlens.functions.text import WHITESPACE_CHARS


def expected(cell: str | None) -> datetime | None:
    """The rule: strip, then YYYY-MM-DD, YYYY-MM-DD HH:MM:SS or M/D/YYYY naming a real time."""
    if cell is None:
        return None
    t = cell.strip()
    formats = (
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    )
    for shape, fmt in formats:
        if re.fullmatch(shape, t, flags=re.ASCII):
            try:
                return datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def cells(n: int, seed: int) -> list[str | None]:
    rnd = random.Random(seed)

    def pad() -> str:
        return "".join(rnd.choice(WHITESPACE_CHARS) for _ in range(rnd.choice([0, 0, 1, 2])))

    out: list[str | None] = [None, "", " ", "TBD", "pending", "n/a", "?", "2019-02-30", "2/29/2021"]
    for _ in range(n):
        y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        hh, mm, ss = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        body = rnd.choice([
            f"{y:04d}-{m:02d}-{d:02d}",
            f"{y:04d}-{m:02d}-{d:02d} {hh:02d}:{mm:02d}:{ss:02d}",
            f"{m}/{d}/{y}",
            f"{m:02d}/{d:02d}/{y}",
            f"{y}-{m}-{d}",
            f"{y:04d}-{m:02d}-{d:02d}T{hh:02d}:{mm:02d}:{ss:02d}",
            f"{m}/{d}/{y % 100:02d}",
            f"{y:04d}/{m:02d}/{d:02d}",
        ])
        out.append(pad() + body + pad())
    return out


def test_parser_matches_the_rule(spark):
    values = cells(3000, seed=11)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, cell string")
    got = {r.i: r.parsed for r in df.select("i", parse_date_cell("cell").alias("parsed")).collect()}
    mismatches = [(values[i], got[i], expected(values[i])) for i in range(len(values)) if got[i] != expected(values[i])]
    assert not mismatches, mismatches[:10]
    assert sum(v is not None for v in got.values()) > 500
