"""Key checks and surrogate ids for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from barlake.session import reliable_checkpoint


class DuplicateKeyError(ValueError):
    """A load batch holds a NULL or repeated key; the load must not write anything."""


def duplicate_keys(batch: DataFrame, keys: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """Keys held by more than one row (exact repeats counted), plus any key with a NULL part.

    Columns: the keys and ``rows``.  A partial aggregate runs before the shuffle, so a hot key
    costs one row per task.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


def assert_unique_keys(batch: DataFrame, keys: Sequence[str] = ("symbol", "date")) -> None:
    """Raise :class:`DuplicateKeyError` when the batch has a NULL or repeated key."""
    offending = duplicate_keys(batch, keys).limit(5).collect()
    if offending:
        raise DuplicateKeyError(f"batch has NULL or repeated keys, e.g. {[r.asDict() for r in offending]}")


def check_batch_keys(batch: DataFrame, keys: Sequence[str] = ("symbol", "date")) -> int:
    """Count the batch's rows and raise :class:`DuplicateKeyError` on a NULL or repeated key.

    One partial aggregate answers both questions, so an empty batch and a bad key are found in a
    single pass.  Returns the number of rows.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                      F.count_if((F.col("_n") > 1) | any_null).alias("bad")).first()
    if row["bad"]:
        offending = duplicate_keys(batch, keys).limit(5).collect()
        raise DuplicateKeyError(f"batch has NULL or repeated keys, e.g. {[r.asDict() for r in offending]}")
    return int(row["rows"])


def assign_ids(rows: DataFrame, start_after, id_col: str = "id") -> DataFrame:
    """Number ``rows`` with the consecutive integers start_after+1 .. start_after+n.

    No unpartitioned window over the data: each row gets its position inside its partition from
    ``monotonically_increasing_id``, and each partition an offset from a table with one row per
    partition (bounded by the partition count), which is broadcast.  The input is checkpointed
    first so both passes see identical partitions even after an executor loss.
    """
    base = reliable_checkpoint(rows)
    tagged = base.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(id_col, (F.lit(int(start_after or 0)) + F.col("_off") + F.col("_pos") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_pos", "_off")


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """Greatest id of a table, 0 when empty (one aggregate; Parquet min/max statistics help)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)
