"""Daily transient search counts per facility, kept up to date from the search log read as a stream.

Searches can arrive days after they occurred and can be delivered again.
Each micro-batch reduces its rows to distinct (facility, day, search) keys and
appends only keys not yet stored; the stored key table, partitioned by day,
is the job's state.  Late rows for any past day are accepted, a re-delivered
search is stored once, and a replayed micro-batch after a stop finds its keys
already stored, so nothing is lost or counted twice.  No key state is held in
executor memory, so state size is bounded by storage, not by memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.plans.context import Run
from stallwise.sources.tables import SCHEMAS

KEY_SCHEMA = "facility_id BIGINT, search_uuid STRING, search_date DATE"
KEYS = ["facility_id", "search_date", "search_uuid"]


def search_keys(searches: DataFrame) -> DataFrame:
    """Distinct (facility, UTC day of occurrence, search id) of transient searches."""
    return searches.filter(F.col("search_type") == F.lit("TRANSIENT")).select(
        "facility_id", "search_uuid", F.to_date("occurred_utc").alias("search_date")
    ).dropDuplicates(KEYS)


def _merge_keys(keys_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = search_keys(batch)
        stored = spark.read.schema(KEY_SCHEMA).parquet(keys_path)
        days = fresh.select("search_date").distinct()
        known = stored.join(days, "search_date", "left_semi")
        new = fresh.join(known, KEYS, "left_anti")
        # In day order each day goes to few tasks, so a batch adds few files a day; a large day is shared.
        new.repartitionByRange("search_date", "search_uuid").write.mode("append").partitionBy("search_date").parquet(keys_path)

    return merge


def search_demand_counts(spark: SparkSession, keys_path: str) -> DataFrame:
    """Current counts from the stored keys: one row per facility and day."""
    return spark.read.schema(KEY_SCHEMA).parquet(keys_path).groupBy("facility_id", "search_date").agg(
        F.count(F.lit(1)).alias("search_count")
    )


def run_search_demand_stream(spark: SparkSession, source: str, keys_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every search file not yet seen under ``source`` and return the updated counts.

    ``source`` is a folder or file pattern of search files; progress is kept
    in ``checkpoint``, so a later call resumes after the last processed file.
    """
    spark.createDataFrame([], KEY_SCHEMA).write.mode("append").partitionBy("search_date").parquet(keys_path)
    reader = spark.readStream.schema(SCHEMAS["searches"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream.foreachBatch(_merge_keys(keys_path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return search_demand_counts(spark, keys_path)


def search_demand_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily transient search counts per facility from the search log read as a stream."""
    run = Run.of(spark, root)
    keys_path, checkpoint = run.location("search_keys"), run.location("search_stream_progress")
    return run_search_demand_stream(spark, f"{root.rstrip('/')}/searches*.parquet", keys_path, checkpoint)
