"""Column functions on hand-made rows: zones across daylight saving, segment rules, periods."""

import datetime as dt

from stallwise.functions import time as T
from stallwise.plans.facilities import SALES_PERIODS, sales_bounds

AS_OF = dt.datetime(2026, 6, 10, 17, 0)


def test_zone_conversion_on_the_spring_forward_day(spark):
    row = spark.range(1).select(
        T.utc_to_zone(T.ts(dt.datetime(2024, 3, 10, 8, 30)), "America/Chicago").alias("chicago"),
        T.utc_to_zone(T.ts(dt.datetime(2024, 3, 10, 8, 30)), "America/Phoenix").alias("phoenix"),
    ).first()
    assert row.chicago == dt.datetime(2024, 3, 10, 3, 30)
    assert row.phoenix == dt.datetime(2024, 3, 10, 1, 30)


def test_period_bounds():
    assert T.week_bounds(AS_OF, -4, 0) == (dt.datetime(2026, 5, 11), dt.datetime(2026, 6, 8))
    assert sales_bounds(SALES_PERIODS["last_year"], AS_OF, T.HOME_TZ) == (dt.datetime(2025, 5, 12), dt.datetime(2025, 6, 9))
    assert sales_bounds(SALES_PERIODS["p90d_monthly"], AS_OF, T.HOME_TZ) == (
        dt.datetime(2026, 3, 12, 5), dt.datetime(2026, 6, 10, 5))
    assert T.wall_time(AS_OF, T.HOME_TZ) == dt.datetime(2026, 6, 10, 12, 0)
    assert T.month_bounds(AS_OF, -1, 1) == (dt.datetime(2026, 5, 1), dt.datetime(2026, 7, 1))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from conftest import data_dir
    from stallwise.plans import facilities, reports

    root = data_dir("sf0.01")
    jobs = (facilities.period_sales_p4w_job, facilities.sellout_p1w_job, reports.utilization_grid_job)
    utc = [sorted(map(tuple, job(spark, root).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert spark.range(1).select(T.ts(AS_OF).cast("string").alias("t")).first().t == "2026-06-10 17:00:00"
        other = [sorted(map(tuple, job(spark, root).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
