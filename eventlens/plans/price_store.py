"""One stored price table for all studies, kept up to date while bar files arrive.

Bar lines are kept in a :class:`~eventlens.plans.row_log.RowLog`, which takes each line once. The price
table has one record per symbol and exact timestamp, the prices of the pair's first line in input order
and the number of its lines. It lies in buckets by symbol, and a bucket in one or several parts: new lines
add a part with the records they make, and readers join the records that a pair has in several parts. Only
a bucket with few records or with ``MOST_PARTS`` is written anew as one part, so what a merge costs grows
with the new lines, not with the prices that earlier files brought.

``state`` lists, for each merge, the buckets written with their number of records, whether they add to the
bucket's earlier parts, the log's version it covers and the withdrawn deliveries it has taken out. Writing it commits the merge, so one
that was stopped is simply repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.returns import nan_to_null
from eventlens.plans.row_log import RowLog
from eventlens.session import path_exists, stored_side

BUCKETS = 64
MOST_PARTS = 8
FEW_RECORDS = 10_000

_PRICES = "symbol string, date timestamp_ntz, open double, close double, bar_rows bigint, delivery_id bigint, row_in_file bigint"
_STATE = "v bigint, lines_version bigint, bucket int, delivery_id bigint, adds boolean, records bigint"
_NO_ID = -(2**63)


def _first_lines(records: DataFrame) -> DataFrame:
    """One record per symbol and date from several, those of single lines among them.

    The first line is found within each file and then among the files, by one number each time. A missing
    place comes first.
    """
    placed = records.withColumns({c: F.coalesce(c, F.lit(_NO_ID)) for c in ("delivery_id", "row_in_file")})
    # Dealt before they are grouped, so that both groupings share one shuffle.
    by_file = placed.repartition("symbol", "date").groupBy("symbol", "date", "delivery_id").agg(
        F.min_by("open", "row_in_file").alias("open"), F.min_by("close", "row_in_file").alias("close"),
        F.sum("bar_rows").alias("bar_rows"), F.min("row_in_file").alias("row_in_file"))
    first = by_file.groupBy("symbol", "date").agg(
        F.min_by("open", "delivery_id").alias("open"), F.min_by("close", "delivery_id").alias("close"), F.sum("bar_rows").alias("bar_rows"),
        F.min("delivery_id").alias("delivery_id"), F.min_by("row_in_file", "delivery_id").alias("row_in_file"))
    return first.withColumns({c: F.nullif(c, F.lit(_NO_ID)) for c in ("delivery_id", "row_in_file")})


@dataclass
class PriceStore:
    """Prices under ``root``, in ``buckets`` parts by symbol; keep that number for the life of a store."""

    spark: SparkSession
    root: str
    buckets: int = BUCKETS
    lines: RowLog = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.lines = RowLog(self.spark, f"{self.root}/lines", S.BARS_SCHEMA, S.BAR_ROW_KEY)

    def _bucket(self) -> Column:
        return F.pmod(F.hash("symbol"), F.lit(self.buckets)).alias("bucket")

    def _as_records(self, lines: DataFrame) -> DataFrame:
        return lines.where("symbol IS NOT NULL AND date IS NOT NULL").select(
            "symbol", "date", nan_to_null("open").alias("open"), nan_to_null("close").alias("close"),
            F.lit(1).cast("bigint").alias("bar_rows"), "delivery_id", "row_in_file")

    def _state(self) -> DataFrame:
        path = f"{self.root}/state"
        return self.spark.read.schema(_STATE).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], _STATE)

    def _parts(self, buckets: list[int] | None = None) -> dict[int, list[Row]]:
        """The current parts of each bucket, or of those given: the version and the number of records."""
        found: dict[int, list[Row]] = {}
        for mark in self._state().where("bucket IS NOT NULL").orderBy("v").collect():
            if buckets is None or mark.bucket in buckets:
                found[mark.bucket] = [*(found.get(mark.bucket, []) if mark.adds else []), mark]
        return found

    def _folders(self, buckets: list[int] | None = None) -> list[str]:
        """The folders of the current parts of each bucket, or of those given."""
        return [f"{self.root}/prices/v={part.v}/bucket={b}" for b, parts in self._parts(buckets).items() for part in parts]

    def _read(self, buckets: list[int] | None = None, symbols: DataFrame | None = None) -> DataFrame:
        folders = self._folders(buckets)
        if not folders:
            return self.spark.createDataFrame([], _PRICES)
        found = self.spark.read.schema(_PRICES).parquet(*folders)
        if symbols is not None:
            found = found.join(symbols, "symbol", "left_semi")
        # A bucket in one part has each pair once.
        names = [folder.rpartition("/")[2] for folder in folders]
        return _first_lines(found) if len(set(names)) < len(names) else found

    def prices(self, symbols: DataFrame | None = None) -> DataFrame:
        """``symbol, date, open, close, bar_rows`` and the first line's place, of all or some ``symbols``.

        For a list of symbols only their buckets are read.
        """
        if symbols is None:
            return self._read()
        symbols = stored_side(symbols.select("symbol").where("symbol IS NOT NULL").distinct(), "symbols")
        buckets = [r.bucket for r in symbols.select(self._bucket()).distinct().collect()]
        return self._read(buckets, symbols)

    def news(self, after: int, symbols: DataFrame) -> DataFrame:
        """Price records of ``symbols`` made from the lines of the versions ``after`` one alone.

        A merge that only added parts has written these records already.
        """
        symbols = stored_side(symbols.select("symbol").distinct(), "symbols")
        parts = self._state().where((F.col("lines_version") > after) & F.col("bucket").isNotNull()).collect()
        if parts and all(part.adds for part in parts):
            found = self.spark.read.schema(_PRICES).parquet(*(f"{self.root}/prices/v={part.v}/bucket={part.bucket}" for part in parts))
            found = found.join(symbols, "symbol", "left_semi")
            return found if len({part.v for part in parts}) == 1 else _first_lines(found)
        return _first_lines(self._as_records(self.lines.rows(after)).join(symbols, "symbol", "left_semi"))

    def merge(self, bars: DataFrame) -> None:
        """Take in cleaned bar lines; lines that are stored already change nothing."""
        self.lines.add(bars)
        self.catch_up()

    def withdraw(self, deliveries: DataFrame) -> None:
        """Take the lines of ``deliveries`` out; prices then come from the lines that are left."""
        self.lines.withdraw(deliveries)
        self.catch_up()

    def catch_up(self) -> None:
        """Bring the prices to the state of the lines."""
        state = self._state()
        done, last = state.agg(F.max("lines_version"), F.max("v")).first()
        done, version, covered = done or 0, (last or 0) + 1, self.lines.version()
        gone = stored_side(self.lines.withdrawn().join(state.select("delivery_id"), "delivery_id", "left_anti"), "gone")
        taken_out = not gone.isEmpty()
        if covered == done and not taken_out:
            return
        records = self._as_records(self.lines.rows(after=done))
        pairs = None
        if taken_out:
            # Only the dates that the withdrawn lines priced are priced again from all lines left.
            lost = self._as_records(self.lines.all_rows().join(gone, "delivery_id", "left_semi"))
            pairs = stored_side(lost.select("symbol", "date").distinct(), "pairs")
            left = self._as_records(self.lines.rows()).join(pairs, ["symbol", "date"], "left_semi")
            records = stored_side(_first_lines(records.join(pairs, ["symbol", "date"], "left_anti").unionByName(left)), "new-prices")
            anew = list(range(self.buckets))
        else:
            anew = [b for b, parts in self._parts().items() if len(parts) >= MOST_PARTS or sum(p.records or 0 for p in parts) < FEW_RECORDS]
        whole = []
        if anew:
            touched = records.select("symbol") if pairs is None else records.select("symbol").unionByName(pairs.select("symbol"))
            whole = sorted({r.bucket for r in touched.select(self._bucket()).distinct().collect()} & set(anew))
        if whole:
            kept = self._read(whole)
            records = records.unionByName(kept if pairs is None else kept.join(pairs, ["symbol", "date"], "left_anti"))
        path = f"{self.root}/prices/v={version}"
        # Repeated lines are joined before records are dealt by bucket, so a symbol with very many lines fits its task.
        _first_lines(records).select(self._bucket(), "*").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = {r.bucket: r["count"] for r in self.spark.read.schema(f"{_PRICES}, bucket int").parquet(path).groupBy("bucket").count().collect()}
        for bucket in set(whole) - set(written):  # a bucket that has lost its last price
            self.spark.createDataFrame([], _PRICES).write.mode("overwrite").parquet(f"{path}/bucket={bucket}")
        marks = self.spark.createDataFrame(
            [(version, covered, b, None, b not in whole, written.get(b, 0)) for b in sorted({*whole, *written})]
            or [(version, covered, None, None, None, None)], _STATE)
        marks = marks.unionByName(gone.select(
            F.lit(version).cast("bigint").alias("v"), F.lit(covered).cast("bigint").alias("lines_version"), "delivery_id"), allowMissingColumns=True)
        marks.coalesce(1).write.mode("append").parquet(f"{self.root}/state")
