"""A training mix of several sources in given shares, in an order that keeps the shares all along.

The golden ratio's multiples fall evenly on the unit interval. Each slot of the schedule takes the
source on whose part of the interval its point falls; the k-th slot of a source takes the k-th
block of equal length from that source's shuffled words, from the start again once it is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

BLOCK_WORDS = 1024
#: The golden ratio's fractional part in units of 2**-31, made odd: its multiples visit every unit once.
_GOLDEN, _UNIT = 1_327_217_885, 1 << 31
_CELLS = 1 << 12
_ROWS_PER_PART = 20_000
_SLOTS_PER_PART = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most_passes: int) -> DataFrame:
    """``sizes`` (one row per source: ``size``, ``weight``) with each source's ``target``.

    The targets share ``share`` times all sizes by weight. None is above ``most_passes`` times its
    source's size; what that cuts off goes to the others by weight until none is above.
    """
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "source")
    up_to_here, from_here = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("all") - F.coalesce(F.sum("most").over(up_to_here), F.lit(0))) / F.sum("weight").over(from_here)
    levels = sizes.withColumns({"most": most_passes * F.col("size"), "all": share * F.sum("size").over(Window.partitionBy())}).withColumn("level", level)
    first_below = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True)
    common = first_below.over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("most").cast("double"), F.coalesce(common * F.col("weight"), F.col("most").cast("double")))
    return levels.withColumn("target", target).drop("most", "all", "level")


def _running_start(rows: DataFrame, group: str, part: str, order: list[Column | str], length: Column) -> DataFrame:
    """``rows`` with ``start``: the sum of ``length`` over the rows of ``group`` before each one.

    Sums per part come first, so that a group of any size is numbered by many tasks.
    """
    parts = rows.groupBy(group, part).agg(F.sum(length).alias("in_part"))
    before = F.sum("in_part").over(Window.partitionBy(group).orderBy(part)) - F.col("in_part")
    inside = F.sum(length).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - length
    return rows.withColumn("inside", inside).join(parts.select(group, part, before.alias("before")), [group, part]).withColumn(
        "start", F.col("before") + F.col("inside")).drop("inside", "before")


def _schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """``slot``, ``source_no`` and ``rank``: as many slots for each source as it needs, in an even order."""
    total = sources.agg(F.sum("slots")).first()[0] or 0
    ends = sources.filter("slots > 0").withColumn("end", F.sum("slots").over(Window.orderBy("source_no")))
    cell = lambda slots: F.floor(slots * _CELLS / F.lit(total))
    parts = ends.select("source_no", "slots", "end", F.explode(F.sequence(cell(F.col("end") - F.col("slots")), cell(F.col("end")))).alias("cell"))
    point = F.col("id") % _UNIT * _GOLDEN % _UNIT / _UNIT
    points = spark.range(total).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    drawn = points.join(parts, "cell").filter("point * {0} >= end - slots AND point * {0} < end".format(total)).select(
        "slot", "source_no", F.floor(F.col("slot") / _SLOTS_PER_PART).alias("part"))
    ranked = _running_start(drawn, "source_no", "part", ["slot"], F.lit(1)).select("slot", "source_no", F.col("start").alias("rank"))
    # The points come within a few slots of each source's number; the end of the schedule makes up for that.
    counts = ranked.groupBy("source_no").agg(F.count("*").alias("drawn"))
    short = ends.join(counts, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).filter("drawn < slots")
    rest = short.select("source_no", "end", "slots", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("rank")).select(
        (F.lit(total) + F.col("end") - F.col("slots") + F.col("rank")).alias("slot"), "source_no", "rank")
    enough = ranked.join(ends.select("source_no", "slots"), "source_no").filter("rank < slots").drop("slots")
    return enough.unionByName(rest)


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = 1.5, most_passes: int = 2, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The schedule of the mix, and the documents with what the mix takes of each.

    ``weights`` has every ``source`` once with a positive ``weight``; a null source is a source.
    The schedule has ``slot`` and the words ``first_word`` to ``end_word`` of document ``row`` to
    put there. The second table has that ``row``, the id as ``id_col``, ``size``, ``source_size``,
    ``target`` and ``taken``, repeats counted. Sizes are words; documents without words are never
    taken. Ids may be null or repeat; other columns are ignored. The same rows give the same mix.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "sized-documents")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    named = weights.select(F.col("source").alias("name"), "weight")
    sizes = sizes.join(named, sizes.source.eqNullSafe(named.name)).drop("name")
    sources = source_targets(sizes, share, most_passes).select(
        "source", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).alias("source_no"), "docs",
        F.col("size").alias("source_size"), "target", F.round("target").cast("long").alias("words"),
        F.ceil(F.col("size") / BLOCK_WORDS).alias("blocks"))
    slots = F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(F.col("words") % F.col("source_size") / BLOCK_WORDS)
    sources = stored(sources.withColumn("slots", F.when(F.col("source_size") > 0, slots).otherwise(0)), "sources")

    own = sources.select(F.col("source").alias("name"), "source_no", "docs", "source_size", "target")
    rows = sized.join(own, sized.source.eqNullSafe(own.name)).drop("name")
    part = F.floor(F.pmod("draw", F.lit(_UNIT)) / _UNIT * F.ceil(F.col("docs") / _ROWS_PER_PART))
    filled = rows.filter("size > 0").select("row", "source_no", "size", "draw", part.alias("part"))
    placed = _running_start(filled, "source_no", "part", ["draw", "size", "row"], F.col("size"))
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))
    pieces = placed.select("row", "source_no", "start", "size", F.explode(blocks).alias("block"))

    slots = _schedule(docs.sparkSession, sources).join(sources.select("source_no", "source_size", "words", "blocks"), "source_no").select(
        "slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
        (F.col("words") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")).alias("left"))
    first = F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start")
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS, "left") - F.col("start")
    schedule = stored(slots.join(pieces, ["source_no", "block"]).select(
        "slot", "row", first.alias("first_word"), end.alias("end_word")).filter("first_word < end_word"), "schedule")
    taken = schedule.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return schedule, rows.join(taken, "row", "left").select(
        "row", F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
