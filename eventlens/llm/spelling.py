"""Spelling variants: words one letter apart, the rare ones led back to the frequent.

Words that differ in one letter share most of their letter sequences, so they are looked up by grams.
A gram starts at every letter of a word, read as a ring that closes with an end mark, and grows until
few words have it (the dictionary is the table of these grams and of how many words share each). One
changed letter can spoil only the grams that read it. A word therefore needs just as many of its rarest
grams in the index, and one more: any word one letter away has one of them too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored
from eventlens.session import ship_package

#: A gram that more places than this share grows by a letter, up to the length of the shortest words.
FREQUENT = 32
_SHORTEST_GRAM = 3
_HELD_WORDS = 500_000
_LOWER = bytes(range(256)).lower()


def _counts(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    # Letters are a to z and the two-byte characters U+00C0 to U+00FF.
    word = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % least_chars)
    counts: Counter[bytes] = Counter()

    def batch_of(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.binary()).cast(pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            counts.update(word.findall((text.as_py() or b"").translate(_LOWER)))
            if len(counts) > _HELD_WORDS:
                yield batch_of(counts)
                counts.clear()
    yield batch_of(counts)


def word_counts(docs: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the frequent words of all texts.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(lambda batches: _counts(batches, least_chars), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def gram_index(words: DataFrame, longest: int) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with those ``gram`` and places ``at`` that it needs in the index."""
    ring = F.concat("word", F.lit(" "), "word")
    lengths = range(min(_SHORTEST_GRAM, longest), longest + 1)
    places = words.select("word", "n", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda at: F.substring(ring, at, F.lit(longest)))).alias("at", "gram"))
    # Places with the same first letters lie side by side, so one sort serves the counts of all lengths.
    begins = {length: F.substring("gram", 1, length).alias(f"begin{length}") for length in lengths}
    dealt = places.select("*", *begins.values()).repartition(f"begin{lengths[0]}").sortWithinPartitions(*(f"begin{n}" for n in lengths))
    for length in lengths:
        shared = Window.partitionBy(*(f"begin{n}" for n in lengths if n <= length))
        dealt = dealt.withColumn(f"places{length}", F.count(F.lit(1)).over(shared))
    entry = F.lit(None)
    for length in reversed(lengths):
        own = F.struct(F.col(f"places{length}").alias("places"), F.col(f"begin{length}").alias("gram"), "at", F.lit(length).alias("length"))
        entry = own if length == longest else F.when(F.col(f"places{length}") <= FREQUENT, own).otherwise(entry)

    grams = dealt.select("word", "n", entry.alias("entry")).groupBy("word", "n").agg(F.collect_list("entry").alias("grams"))
    around = F.length("word") + 1
    spoilt = F.array_max(F.transform(F.sequence(F.lit(0), F.length("word")), lambda letter: F.size(F.filter(
        "grams", lambda gram: F.pmod(letter - gram["at"], around) < gram["length"]))))
    needed = F.slice(F.array_sort("grams"), F.lit(1), spoilt + 1)
    return grams.select("word", "n", F.explode(needed).alias("entry")).select("word", "n", "entry.gram", "entry.at")


def near_words(words: DataFrame, least_chars: int) -> DataFrame:
    """Pairs of ``words`` one inserted, deleted or replaced letter apart, in both orders: ``word``, ``near``, ``near_n``.

    No word may be shorter than ``least_chars``.
    """
    index = stored(gram_index(words, least_chars), "grams")
    other = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "gram", F.col("at").alias("near_at"))
    # A letter more or less moves the grams behind it by one place.
    close = (F.abs(F.col("at") - F.col("near_at")) <= 1) & (F.col("word") < F.col("near"))
    pairs = index.join(other, "gram").filter(close).filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    pairs = stored(pairs, "near-words")
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that its forms lead to; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.filter("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with the spelling that each is a variant of.

    Per word of at least ``least_chars`` letters (3 or more) and ``least_count`` occurrences ``n``:
    ``n_near``, the words one inserted, deleted or replaced letter away; ``form``, the most frequent of
    them (the first in code-point order, if several are) where it occurs at least ``ratio`` times as
    often, else null, with ``form_n``; and ``root``, the word at the end of the chain of forms, itself if it has
    none. Null and empty texts have no words; rows may repeat and count each time; other columns are ignored.
    """
    if least_chars < 3 or ratio < 2:
        raise ValueError("least_chars must be 3 or more and ratio 2 or more")
    words = stored(word_counts(docs, text_col, least_chars, least_count), "words")
    near = near_words(words, least_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("first"))
    frequent = -F.col("first.minus_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("first.near")).alias("form"), F.when(frequent, -F.col("first.minus_n")).alias("form_n")), "forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
