"""Starting a streaming query and waiting for the data that has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# A century: older than any delivery.
ANY_AGE = "36500d"


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None, timeout_s: int | None = None):
    """Process every file that has landed, then stop; fail if the query failed.

    Waits as long as the files take, unless ``timeout_s`` is given.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def landing_stream(spark, folder: str, schema, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``folder`` (matched by ``pattern``), in declared types.

    Files count whatever their modification times: a late copy of an old
    delivery keeps its time stamps, and Spark by default passes over files a
    week older than the newest.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
