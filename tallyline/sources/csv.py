"""CSV extracts: a folder of part files with one header row each.

Values round-trip exactly: fields are quoted when needed and embedded quotes
are doubled, leading and trailing spaces are kept, and line breaks inside
values survive because the reader parses multi-line records.  Null and empty
text both come back null.  Every column is read as text and bound by header
name; callers cast by name.  All files of a folder must have the same header: one
with other names or another order fails the read.

Multi-line parsing reads each file in one task, so the writer starts a new file
after FILE_ROWS rows: however large the extract, no task reads more than a few
files of bounded length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
FILE_ROWS = 500_000
# Without enforceSchema, a file whose header differs from the others' fails instead of swapping columns.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "inferSchema": "false", "mode": "FAILFAST", "enforceSchema": "false"}


@dataclass(frozen=True)
class CsvWrite:
    written: bool
    rows: int


def csv_sink(df: DataFrame, path: str, check_empty: bool = True) -> CsvWrite:
    """Replace the CSV folder at ``path`` with ``df``; write nothing for an empty input.

    An empty input leaves any older folder at ``path`` untouched.  The row
    count is observed during the write, not by a second pass.  Callers that
    already know ``df`` has rows pass ``check_empty=False``.
    """
    if check_empty and df.isEmpty():
        return CsvWrite(written=False, rows=0)
    obs = Observation("csv_sink")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)
    return CsvWrite(written=True, rows=int(obs.get["rows"]))


def csv_scan(spark: SparkSession, path: str, columns: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a CSV folder by header, every value as text, failing when ``path`` is missing.

    With ``columns``, the result has exactly those columns, bound by header name
    and cast to the given types (absent headers give nulls).
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    if columns is None:
        return raw
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f"`{name}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns.items()
    ])
