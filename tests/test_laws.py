"""Laws the results must keep: symmetry, non-overlap, one row per key, non-empty results."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stallwise.plans import facilities, ledger, profile, refresh, reports

ROOT = "sf0.01"


def test_current_rentals_counts(spark):
    cur = ledger.current_rentals_job(spark, data_dir("odd"))
    raw = spark.read.parquet(f"{data_dir('odd')}/rentals.parquet")
    assert cur.count() == raw.select("rental_id").distinct().count()
    assert cur.filter(~((F.col("deliveries") >= F.col("versions")) & (F.col("versions") >= 1))).count() == 0
    assert cur.filter(F.col("deliveries") > 1).count() > 0


@pytest.mark.parametrize("job,key", [
    (profile.facility_facts_job, "parking_spot_id"),
    (facilities.period_sales_p4w_job, "parking_spot_id"),
])
def test_wide_tables_have_one_row_per_key(spark, job, key):
    df = job(spark, data_dir(ROOT))
    assert df.count() == df.select(key).distinct().count() > 0


def test_facility_profile_is_wide(spark):
    assert len(profile.facility_facts_job(spark, data_dir(ROOT)).columns) >= 90


def test_ledger_refresh_counts_match_the_jobs(spark):
    root = data_dir(ROOT)
    counts = {r.table_name: r.row_count for r in refresh.ledger_refresh_job(spark, root).collect()}
    assert counts["rental_ledger"] == ledger.rental_ledger_job(spark, root).count()
    assert counts["rental_facts"] == ledger.rental_facts_job(spark, root).count()
    assert counts["fx_daily_rates"] == ledger.fx_daily_rates_job(spark, root).count()
    assert counts["rental_fee_summary"] == ledger.rental_fee_summary_job(spark, root).count()


@pytest.mark.parametrize("name,job", refresh.MODEL_JOBS)
def test_model_jobs_return_rows(spark, name, job):
    if name == "stall_availability_airport":
        pytest.skip("no airport facility has availability rows at this scale")
    assert job(spark, data_dir(ROOT)).limit(1).count() == 1


@pytest.mark.parametrize("scale", ["odd", ROOT])
def test_sales_family_equals_each_preset(spark, scale):
    from stallwise.plans.context import Run
    from stallwise.plans.ledger import ledger_facts_of

    run = Run.of(spark, data_dir(scale))
    family = facilities.period_sales_family(ledger_facts_of(run), facilities.SALES_PERIODS, run.as_of, run.home_tz)
    for preset in facilities.SALES_PERIODS:
        one = facilities.period_sales_of(run, preset)
        part = family.select("parking_spot_id", *[F.col(f"{preset}_{c}").alias(c) for c in one.columns
                                                  if c != "parking_spot_id"]).filter(F.col("rental_count").isNotNull())
        assert sorted(map(tuple, part.select(*one.columns).collect())) == sorted(map(tuple, one.collect())), preset


@pytest.mark.parametrize("scale", ["odd", ROOT])
def test_stall_family_equals_each_daypart(spark, scale):
    from stallwise.plans.common import spot_zones
    from stallwise.plans.context import Run

    run = Run.of(spark, data_dir(scale))
    zones = spot_zones(run.raw("spots"), run.raw("cities"))
    family = facilities.stall_availability_family(
        run.raw("inventory_slots"), run.raw("spots"), zones, facilities.DAYPARTS, run.as_of,
        facilities.airport_spots(run.raw("opportunities")))
    assert family.count() > 0
    for preset in facilities.DAYPARTS:
        one = facilities.stall_availability_of(run, preset)
        part = family.select("parking_spot_id", *[F.col(f"{preset}_{c}").alias(c) for c in one.columns
                                                  if c != "parking_spot_id"])
        part = part.filter(F.col("est_avg_stalls_available").isNotNull() | F.col("est_min_stalls_available").isNotNull())
        assert sorted(map(tuple, part.collect())) == sorted(map(tuple, one.collect())), preset


@pytest.mark.parametrize("scale", ["odd", ROOT])
def test_sellout_family_equals_each_period(spark, scale):
    from stallwise.plans.common import spot_zones
    from stallwise.plans.context import Run

    run = Run.of(spark, data_dir(scale))
    slots = run.raw("inventory_slots")
    family = facilities.sellout_family(slots, spot_zones(run.raw("spots"), run.raw("cities")), run.as_of, run.home_tz).cache()
    for prefix, job in (("p1w", facilities.sellout_p1w_job), ("p4w_inventory", facilities.sellout_p4w_job),
                        ("p8w_inventory", facilities.sellout_p8w_job)):
        one = job(spark, data_dir(scale))
        part = family.filter(F.col(f"{prefix}_did_sell_out").isNotNull()).select(
            "parking_spot_id", *[F.col(f"{prefix}_{c}").alias(c) for c in one.columns if c != "parking_spot_id"])
        assert dict(part.dtypes) == dict(one.dtypes)
        rows = one.collect()
        assert rows and sorted(map(str, part.select(*one.columns).collect())) == sorted(map(str, rows)), prefix


@pytest.mark.parametrize("scale", ["odd", ROOT])
def test_issue_rate_family_equals_each_window(spark, scale):
    from stallwise.functions import time as T
    from stallwise.plans.context import Run

    run = Run.of(spark, data_dir(scale))
    led, flagged = ledger.rental_ledger_of(run), facilities.flagged_rentals(ledger.current_rentals_of(run))
    windows = {"p4w": T.week_bounds(run.as_of, -4, 0), "p48w": T.week_bounds(run.as_of, -8, -4)}
    family = facilities.issue_rate_family(led, flagged, windows)
    for name, bounds in windows.items():
        one = facilities.issue_rate(led, flagged, bounds)
        part = family.select("parking_spot_id", F.col(f"{name}_issue_rate").alias("issue_rate")).filter(
            F.col("issue_rate").isNotNull())
        assert sorted(map(tuple, part.collect())) == sorted(map(tuple, one.collect())), name


@pytest.mark.parametrize("scale", ["odd", ROOT])
def test_pivots_hold_all_remit_and_reservations(spark, scale):
    root = data_dir(scale)
    total = lambda df, *c: tuple(round(x, 6) for x in df.agg(*[F.sum(x) for x in c]).first())
    weekly, pivot = reports.facility_weekly_remit_job(spark, root), reports.portfolio_weekly_job(spark, root)
    assert total(weekly, "net_remit", "reservation_count") == total(pivot, "net_remit", "reservation_count")
    assert weekly.count() == pivot.count()
    assert total(reports.facility_mtd_job(spark, root), "net_remit") == total(reports.portfolio_mtd_job(spark, root), "net_remit")


def test_references_to_missing_spots_are_no_spots(spark):
    from stallwise.plans.common import known_spots_only, spot_link

    refs = spark.createDataFrame([("a", " 5\t", False), ("b", "6", False), ("c", "TBD", False), ("d", "5", True)],
                                 "opportunity_id STRING, spot_ref STRING, is_deleted BOOLEAN")
    spots = spark.createDataFrame([(5,)], "parking_spot_id LONG")
    linked = known_spots_only(refs, spots).select("opportunity_id", spot_link().alias("s")).collect()
    assert {r.opportunity_id: r.s for r in linked} == {"a": 5, "b": None, "c": None, "d": None}


def test_stored_tables_are_found_again_and_survive_a_stopped_write(spark):
    from stallwise.sources.store import latest_version, table_location, version_path, write_table

    place = table_location(spark, "numbers", "some folder", 1)
    assert place == table_location(spark, "numbers", "some folder", 1) != table_location(spark, "numbers", "some folder", 2)
    write_table(spark.range(5), place)
    spark.range(99).write.parquet(version_path(place, 2))  # a write that stopped before its commit
    assert latest_version(spark, place) == 1
    days = spark.range(200_000).selectExpr("id", "if(id % 1000 = 0, date'2026-01-02', date'2026-01-01') as day")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # Spark would put this little data in one task
    spark.conf.set(joined, "false")
    again = write_table(days, place, ["day"], ["id"])
    spark.conf.unset(joined)
    assert again.count() == 200_000 and latest_version(spark, place) == 2
    assert len(again.filter("day = '2026-01-01'").select(F.input_file_name()).distinct().collect()) > 1  # one large day, several files


def test_refresh_reads_new_exports(spark):
    import shutil
    import tempfile

    root = tempfile.mkdtemp(prefix="exports-")
    for name in ("rentals", "spots", "cities", "fx_quotes"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")
    before = {r.table_name: r.row_count for r in refresh.ledger_refresh_job(spark, root).collect()}
    rentals = spark.read.parquet(f"{data_dir('sf0.001')}/rentals.parquet")
    more = rentals.unionByName(rentals.filter("subscription_id is null").limit(1).withColumn("rental_id", F.lit(-1).cast("long")))
    more.write.parquet(f"{root}/new")
    os.replace(f"{root}/rentals.parquet", f"{root}/old")
    os.replace(f"{root}/new", f"{root}/rentals.parquet")
    after = {r.table_name: r.row_count for r in refresh.ledger_refresh_job(spark, root).collect()}
    assert after["rental_facts"] == before["rental_facts"] + 1 and after["rental_ledger"] > before["rental_ledger"]
