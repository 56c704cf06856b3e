"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.sinks.backup import _fs
from barlake.sinks.tables import read_or_none


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``: a folder of landed files, or a single landed file."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A file stream needs a folder or a glob; a one-character class turns the file into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_time() -> dt.datetime:
    """The micro-batch's UTC wall-clock time, without zone (stored as TIMESTAMP_NTZ)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream; with ``available_now`` process everything landed so far, then stop."""
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and not processing_time:
        query.awaitTermination()
    return query


def batch_folders(spark: SparkSession, path: str) -> list[int]:
    """Batch ids that have a ``batch_id=<n>`` folder under ``path`` (a metadata listing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches_before(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """Rows written by batches with a smaller id, or None when there are none."""
    earlier = [b for b in batch_folders(spark, path) if b < batch_id]
    if not earlier:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[f"{path}/batch_id={b}" for b in earlier])


def read_latest_before(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """The output of the most recent batch with a smaller id, or None.

    For per-batch manifests that carry cumulative values, this reads one small folder instead of
    every earlier batch's.
    """
    earlier = [b for b in batch_folders(spark, path) if b < batch_id]
    if not earlier:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/batch_id={earlier[-1]}")


def seeded_buckets(spark: SparkSession, table_dir: str) -> int | None:
    """The bucket count a stream table was seeded with (0: none), or None if its seed never finished."""
    marker = read_or_none(spark, f"{table_dir}_seed", "buckets int")
    row = None if marker is None else marker.first()
    return None if row is None else row["buckets"]


def mark_seeded(spark: SparkSession, table_dir: str, buckets: int = 0) -> None:
    """Record, after the seed is written, that the stream table is complete."""
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{table_dir}_seed")
