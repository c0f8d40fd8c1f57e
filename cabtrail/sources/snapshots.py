r"""CSV snapshots of tables: a header line, no index column, values kept exactly.

Leading and trailing spaces are kept (Spark trims them on write by default),
NULL is written as ``\N`` and an empty string as ``""``, so NULL and empty
text stay apart and a table read back with its schema equals what was written.
A text that is itself ``\N`` gets one more backslash, as do texts with more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS = "yyyy-MM-dd HH:mm:ss"

_WRITE = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
_READ = {**CSV_READ, "mode": "FAILFAST"}

# Texts may hold line ends, so one task reads a whole file: files stay small, however large the table is.
FILE_ROWS = 250_000


def _change_texts(df: DataFrame, change) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: change(F.col(c)) for c in texts}) if texts else df


def write_csv_snapshot(df: DataFrame, path: str, single_file: bool = False, time_format: str = MICROSECONDS) -> str:
    """Replace the CSV folder at ``path`` with the table's rows."""
    out = _change_texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    out = out.repartition(1) if single_file else out
    writer = out.write.mode("overwrite").options(**_WRITE, timestampNTZFormat=time_format)
    writer.option("maxRecordsPerFile", 0 if single_file else FILE_ROWS).csv(path)
    return path


def read_csv_snapshot(
    spark: SparkSession, path: str, schema: T.StructType, time_format: str = MICROSECONDS
) -> DataFrame:
    """Read a snapshot back with its declared schema."""
    stored = spark.read.schema(schema).options(**_READ, timestampNTZFormat=time_format).csv(path)
    return _change_texts(stored, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
