"""Merging rental export batches into a stored current-rentals table.

The table is kept in parts of consecutive rental ids.  A merge rewrites only the
parts that its batch changes and commits them together, so a stop during
a merge leaves the table as before the batch, and a finished one as after it.  A batch
that brings nothing newer (a replay) writes nothing.  The row kept for
a rental is its greatest ``exported_at``; an older or repeated export never
replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stallwise.sources.store import by_folder, read_parts, replace_parts
from stallwise.sources.tables import SCHEMAS

RENTALS_PER_PART = 1_000_000
PART = "rental_group"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    columns = spark.createDataFrame([], SCHEMAS["rentals"]).schema.fields
    return read_parts(spark, root, StructType([*columns, StructField(PART, LongType())]), PART)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-rentals table (all rental columns)."""
    return _stored(spark, root).drop(PART)


def merged_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest row of each rental, in ranges of rental ids; of equally new ones, the stored row stays.

    Whole rows are shuffled once: ranges bring a rental's rows together and are also what its part's files hold.
    """
    rows = stored.withColumn("_stored", F.lit(True)).unionByName(batch.withColumn("_stored", F.lit(False)))
    newest = Window.partitionBy(PART, "rental_id").orderBy(F.col("exported_at").desc(), F.col("_stored").desc())
    return by_folder(rows, [PART, "rental_id"]).withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn", "_stored")


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, rentals_per_part: int = RENTALS_PER_PART) -> list[int]:
    """Merge one export batch; returns the parts it changed, none for a replay.

    ``rentals_per_part`` must stay the same for all merges into one table.
    """
    def parts(rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(PART).distinct().collect())

    stored = _stored(spark, root)
    batch = batch.withColumn(PART, F.floor(F.col("rental_id") / rentals_per_part)).select(*stored.columns)
    known = stored.filter(F.col(PART).isin(parts(batch))).select("rental_id", F.col("exported_at").alias("_stored_at"))
    latest = batch.groupBy("rental_id").agg(F.max("exported_at").alias("exported_at"), F.max(PART).alias(PART))
    changed = parts(latest.join(known, "rental_id", "left").filter(
        F.col("_stored_at").isNull() | (F.col("exported_at") > F.col("_stored_at"))
    ))
    if changed:
        touched = F.col(PART).isin(changed)
        replace_parts(merged_rows(stored.filter(touched), batch.filter(touched)), root, PART, changed, spread=False)
    return changed
