"""Incremental jobs: late and repeated searches in a resumed stream, and export-batch merges."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from stallwise.sources.tables import read_table
from stallwise.streaming.search_demand import run_search_demand_stream
from stallwise.streaming.upsert import PART, merge_batch, merged_rows, read_current


def _truth(spark, root):
    s = read_table(spark, root, "searches").filter(F.col("search_type") == "TRANSIENT")
    return s.groupBy("facility_id", F.to_date("occurred_utc").alias("search_date")).agg(
        F.count_distinct("search_uuid").alias("search_count"))


def _rows(df):
    return sorted(tuple(r) for r in df.select("facility_id", "search_date", "search_count").collect())


def test_search_stream_counts_late_and_repeated_searches_once(spark):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "searches.parquet")).sort_by("processed_at")
    n = table.num_rows
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    keys, ckpt = os.path.join(work, "keys"), os.path.join(work, "ckpt")
    pq.write_table(table.slice(0, n // 2), os.path.join(src, "part-1.parquet"))
    first = run_search_demand_stream(spark, src, keys, ckpt)
    assert first.count() > 0
    # the second half arrives later, together with re-deliveries of rows already counted
    pq.write_table(table.slice(n // 2), os.path.join(src, "part-2.parquet"))
    pq.write_table(table.slice(0, n // 4), os.path.join(src, "part-3.parquet"))
    resumed = run_search_demand_stream(spark, src, keys, ckpt)
    assert _rows(resumed) == _rows(_truth(spark, data_dir("sf0.001")))
    again = run_search_demand_stream(spark, src, keys, ckpt)
    assert _rows(again) == _rows(resumed)


def test_merge_batches_keeps_latest_export_and_ignores_replays(spark):
    root = data_dir("odd")
    rentals = read_table(spark, root, "rentals")
    part = F.pmod(F.xxhash64("rental_id", "exported_at"), F.lit(3))
    batches = [rentals.filter(part == i) for i in range(3)]
    table = tempfile.mkdtemp(prefix="upsert-")
    for i in (2, 0, 1):
        assert len(merge_batch(spark, table, batches[i], 200)) > 1
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(table) for f in names)
    before = files()
    assert merge_batch(spark, table, batches[0], 200) == [] and files() == before  # a replay writes nothing
    # an interrupted merge leaves rows without a commit, which readers ignore
    read_current(spark, table).limit(5).write.parquet(os.path.join(table, "rows", "version=4", "rental_group=0"))
    current = read_current(spark, table)
    latest = rentals.groupBy("rental_id").agg(F.max("exported_at").alias("exported_at"))
    assert current.count() == latest.count() == rentals.select("rental_id").distinct().count()
    assert current.join(latest, ["rental_id", "exported_at"], "left_anti").count() == 0
    # an export of one rental rewrites its part alone, also over what the interrupted merge left
    one = current.orderBy("rental_id").limit(1).withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 1 DAY"))
    (changed,) = merge_batch(spark, table, one, 200)
    assert os.listdir(os.path.join(table, "rows", "version=4")).count(f"rental_group={changed}") == 1
    assert read_current(spark, table).count() == latest.count()


def test_merge_shuffles_whole_rows_once(spark):
    rentals = read_table(spark, data_dir("odd"), "rentals").withColumn(PART, F.floor(F.col("rental_id") / 200))
    older, newer = rentals.filter(F.col("rental_id") % 3 < 2), rentals.filter(F.col("rental_id") % 3 > 0)
    merged = merged_rows(older, newer)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.count() == rentals.select("rental_id").distinct().count()
