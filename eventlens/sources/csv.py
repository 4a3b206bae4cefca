"""CSV folders for results: written with a header, read back with an explicit schema, losslessly.

Spark's CSV defaults trim white space, drop sub-millisecond digits of timestamps and escape
quotes with a backslash. The options here keep every value as it was: nulls are written as
nothing and empty strings as ``""``, spaces are kept, timestamps carry all six fractional
digits, and doubles use Java's round-tripping text form.

Each row is one line of a file, so several tasks can share a large file: line breaks within text are
written as ``\\n`` and ``\\r``, and a backslash as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from eventlens.errors import DataQualityError

ENRICHED_FOLDER = "enriched_events.csv"
SUMMARY_FOLDER = "summary_by_group.csv"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The reader maps both an unquoted empty field and a quoted "" to its null value unless the
# quoted one is given a different stand-in, so it is read as a NUL character and mapped back.
_EMPTY_STAND_IN = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_STAND_IN, "mode": "FAILFAST"}


def _on_one_line(text: Column) -> Column:
    for plain, written in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _with_line_breaks(text: Column) -> Column:
    # Between two written backslashes, every other one starts a line break.
    def broken(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), broken), "\\")


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing the folder if it exists.

    ``single_file`` coalesces to one part file; use it only for small tables such as the
    per-class summary.
    """
    out = df.withColumns({c: _on_one_line(F.col(c)) for c in _text_columns(df.schema)})
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the declared column types.

    A missing folder fails the job.
    """
    try:
        # Listing the folder happens here, so a missing folder fails at once.
        raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    except AnalysisException as e:
        raise DataQualityError(f"cannot read CSV folder {path}: {e}") from e
    return raw.withColumns({
        c: F.when(F.col(c) == _EMPTY_STAND_IN, F.lit("")).otherwise(_with_line_breaks(F.col(c))) for c in _text_columns(schema)
    })
