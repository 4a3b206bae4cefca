"""Quality rules that are learned from labelled documents and read like rules written by hand.

Sequential covering: conditions are added to a rule while they single out more low-quality
documents, cut back again on rows kept aside, and the documents the rule covers are set apart
before the next rule is learned. Statistics, counts and the verdict are Spark expressions; the
driver only sees counts per feature and bin.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

log = logging.getLogger(__name__)

_SPACES = " \t\n\x0b\x0c\r"
#: Bins of a feature, cut at quantiles of the low and of the high quality rows.
BINS = 32
MOST_RULES = 10
MOST_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature: at least ``value``, or below it."""

    feature: str
    at_least: bool
    value: float

    def sql(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value!r}D"


Rule = tuple[Condition, ...]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of three words that occurs twice or more."""

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))

    def repeated(s: Column) -> Column:
        near = lambda x, i: x["hash"].eqNullSafe(F.get(s, i)["hash"])
        found = F.transform(s, lambda x, i: F.when(near(x, i - 1) | near(x, i + 1), x["at"]))
        return F.filter(found, lambda at: at.isNotNull())

    places = _with(F.sort_array(_with(words, windows)), repeated)
    covered = F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2))))
    return F.when(F.size(words) >= 3, F.size(covered)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with counts of words, characters, symbols and repeats.

    Words are runs without ASCII white space. A null text counts as empty: all counts are 0.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACES}]+"), lambda w: w != "")
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    split = docs.withColumns({"_words": words, "_lines": filled})
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, _SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }
    return split.withColumns(counts).drop("_words", "_lines", text_col)


def features() -> dict[str, Column]:
    """What the rules look at: sizes and shares made of the counts of ``text_statistics``."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
    }


def _counts(rows: DataFrame, names: list[str]) -> dict[str, list[tuple[int, int]]]:
    """Low and high quality rows per feature and bin."""
    cells = F.explode(F.array(*(F.struct(F.lit(n).alias("feature"), F.col(f"{n}_bin").alias("bin")) for n in names)))
    found = rows.select("low", cells.alias("cell")).groupBy("cell.feature", "cell.bin").agg(
        F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high")).collect()
    out = {n: [(0, 0)] * (BINS + 1) for n in names}
    for row in found:
        out[row.feature][row.bin] = (row.low, row.high)
    return out


def _best_condition(counts: dict[str, list[tuple[int, int]]], cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The threshold with the largest information gain, and the low and high quality rows it leaves."""
    best, most = None, 1e-9
    for name, bins in counts.items():
        low, high = (sum(b[i] for b in bins) for i in (0, 1))
        if not low or not high:
            return None
        before = math.log2(low / (low + high))
        for i, value in enumerate(cuts[name], start=1):
            above = tuple(sum(b[j] for b in bins[i:]) for j in (0, 1))
            for at_least, (p, n) in ((True, above), (False, (low - above[0], high - above[1]))):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > most:
                    best, most = (Condition(name, at_least, value), p, n), gain
    return best


def _covers(rule: Rule) -> Column:
    return F.expr(" AND ".join(c.sql() for c in rule))


def learn_rules(labelled: DataFrame, least_precision: float = 0.9) -> list[Rule]:
    """Ordered rules that each single out low-quality rows of ``labelled``.

    It needs the columns of ``features`` and ``low`` (1: low quality, 0: not). A rule that is right
    for less than ``least_precision`` of the rows kept aside for pruning ends the search. Without
    rows of both kinds there are no rules.
    """
    names = list(features())
    shares = [i / (BINS // 2) for i in range(BINS // 2)]
    kinds = [(n, low) for n in names for low in (0, 1)]
    limits = labelled.agg(*(F.percentile_approx(F.when(F.col("low") == low, F.col(n)), shares, 10_000) for n, low in kinds)).first()
    cuts: dict[str, list[float]] = {n: [] for n in names}
    for (name, _), values in zip(kinds, limits):
        cuts[name] = sorted({*cuts[name], *(v for v in values or () if math.isfinite(v))})
    bins = {f"{n}_bin": sum((F.when(F.col(n) >= v, 1).otherwise(0) for v in cuts[n]), F.lit(0)) for n in names}
    aside = F.pmod(F.xxhash64(*names), F.lit(3)) == 0
    rows = stored(labelled.select("low", *names, aside.alias("aside")).withColumns(bins), "labelled-statistics")

    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        inside = rows.filter("NOT aside")
        while len(rule) < MOST_CONDITIONS:
            found = _best_condition(_counts(inside, names), cuts)
            if not found:
                break
            rule += (found[0],)
            inside = inside.filter(_covers(rule[-1:]))
            if not found[2]:
                break
        if not rule:
            break
        rule, precision = _pruned(rule, rows.filter("aside"))
        if precision < least_precision:
            break
        rules.append(rule)
        rows = rows.filter(~_covers(rule))
    return rules


def _pruned(rule: Rule, aside: DataFrame) -> tuple[Rule, float]:
    """The beginning of ``rule`` that tells the rows kept aside apart best, and its precision there."""
    sums = []
    for i in range(1, len(rule) + 1):
        sums += [F.sum(F.when(_covers(rule[:i]), F.col("low"))), F.sum(F.when(_covers(rule[:i]), 1 - F.col("low")))]
    counts = [n or 0 for n in aside.agg(*sums).first()]
    worth = [((p - n) / (p + n) if p + n else -1.0, -i) for i, (p, n) in enumerate(zip(counts[::2], counts[1::2]), start=1)]
    value, length = max(worth)
    return rule[:-length], (value + 1) / 2


def accepted(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for the first rule that covers a row, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(_covers(rule), False).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with its statistics, ``base_failed`` and ``kept``.

    ``labels`` has the id and ``quality`` (1: good, 0: low). A document fails the base rule with
    fewer than 50 words or when more than half its words stand in repeated windows of three; else
    the learned rules decide. Ids may be null or repeat, columns of any name may be there besides.
    """
    counted = stored(text_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "text-statistics")
    judged = counted.withColumns(features())
    known = labels.filter("quality IS NOT NULL").select(F.col(id_col).alias("id"), (1 - F.col("quality")).cast("long").alias("low"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = learn_rules(judged.filter(~failed).join(known, "id"))
    log.info("learned quality rules: %s", [" AND ".join(c.sql() for c in rule) for rule in rules])
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & accepted(rules)).drop(*features()).withColumnRenamed("id", id_col)
