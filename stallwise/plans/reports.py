"""Operator and portfolio reports: search demand, remit by week and month,
utilisation grids, pivots and the supply-issue alert list.

Facility filters are an optional ``ids`` argument; without it a report covers
every facility.  Search reports read the stored price-experiment table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions import time as T
from stallwise.operators.ranking import ranked_pivot
from stallwise.plans.common import int_mean, linked_opportunities
from stallwise.plans.context import Run
from stallwise.plans.facilities import primary_address
from stallwise.plans.ledger import current_rentals_of, fx_daily_rates_of, latest_rentals_of, rental_facts_of, rental_ledger_of
from stallwise.plans.pricing import price_experiment_of

REPORT_ROWS = 500
REPORT_COLS = 50
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def _ids(df: DataFrame, column: str, ids: Sequence[int] | None) -> DataFrame:
    return df if ids is None else df.filter(F.col(column).isin(*ids))


# ---------------------------------------------------------------- search reports

def recent_searches(experiment: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Experiment rows whose stored start hour falls in the four complete home weeks before ``as_of``."""
    bounds = T.week_bounds(as_of, -4, 0, tz=home_tz)
    return _ids(experiment.filter(T.in_range(F.col("requested_time_starts"), bounds)), "facility_id", ids)


def _weekday() -> Column:
    return T.monday_zero_weekday(F.col("requested_time_starts")) < 5


def daily_search_demand(experiment: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Searches per facility and requested start day."""
    return recent_searches(experiment, as_of, home_tz, ids).groupBy(
        "facility_id", F.to_date("requested_time_starts").alias("search_date")
    ).agg(F.sum("search_count").alias("search_count"))


def experiment_split(experiment: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Weekday searches per facility and experiment arm."""
    return recent_searches(experiment, as_of, home_tz, ids).filter(_weekday()).groupBy(
        "facility_id", "experiment_or_control"
    ).agg(F.sum("search_count").alias("search_count"))


def experiment_facilities(experiment: DataFrame, spots: DataFrame, as_of: dt.datetime, home_tz: str,
                          ids=None, max_rows: int | None = None) -> DataFrame:
    """Facilities with weekday searches and their pricing group, by title; the first ``max_rows`` if given."""
    rows = recent_searches(experiment, as_of, home_tz, ids).filter(_weekday()).select("facility_id").distinct()
    labelled = rows.join(
        spots.select(F.col("parking_spot_id").alias("facility_id"), "title",
                     F.col("experiment_rule_group_id").cast("string").alias("algorithm")), "facility_id"
    )
    ordered = labelled.select("title", "facility_id", "algorithm").distinct().orderBy(
        F.col("title").asc_nulls_last(), "facility_id"
    )
    return ordered.limit(max_rows) if max_rows else ordered


def search_hours(experiment: DataFrame, as_of: dt.datetime, home_tz: str, weekend: bool, ids=None) -> DataFrame:
    """Searches per facility and requested start hour, on weekdays or on weekends."""
    day = ~_weekday() if weekend else _weekday()
    return recent_searches(experiment, as_of, home_tz, ids).filter(day).groupBy(
        "facility_id", F.hour("requested_time_starts").alias("hour_of_day")
    ).agg(F.sum("search_count").alias("search_count"))


def portfolio_searches(experiment: DataFrame, spots: DataFrame, as_of: dt.datetime, home_tz: str,
                       ids=None, max_rows: int | None = None, max_cols: int | None = None) -> DataFrame:
    """Pivot of searches: rows (title, facility, pricing group), columns experiment arm (descending)."""
    cells = recent_searches(experiment, as_of, home_tz, ids).join(
        spots.select(F.col("parking_spot_id").alias("facility_id"), "title",
                     F.col("experiment_rule_group_id").cast("string").alias("algorithm")), "facility_id"
    ).groupBy("experiment_or_control", "title", "facility_id", "algorithm").agg(
        F.coalesce(F.sum("search_count"), F.lit(0)).alias("search_count")
    )
    return ranked_pivot(cells, ["title", "facility_id", "algorithm"], "experiment_or_control", "search_count",
                        sort_col=1, col_descending=True, max_rows=max_rows, max_cols=max_cols)


def _experiment(spark, root):
    run = Run.of(spark, root)
    return run, price_experiment_of(run)


def daily_search_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Transient searches per facility and requested start day over the past four weeks."""
    run, exp = _experiment(spark, root)
    return daily_search_demand(exp, run.as_of, run.home_tz)


def experiment_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday searches per facility in the experiment and control arms."""
    run, exp = _experiment(spark, root)
    return experiment_split(exp, run.as_of, run.home_tz)


def experiment_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with weekday experiment searches and their pricing group."""
    run, exp = _experiment(spark, root)
    return experiment_facilities(exp, run.raw("spots"), run.as_of, run.home_tz)


def weekday_search_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekday searches per facility and requested start hour."""
    run, exp = _experiment(spark, root)
    return search_hours(exp, run.as_of, run.home_tz, weekend=False)


def weekend_search_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekend searches per facility and requested start hour."""
    run, exp = _experiment(spark, root)
    return search_hours(exp, run.as_of, run.home_tz, weekend=True)


def portfolio_searches_job(spark: SparkSession, root: str) -> DataFrame:
    """Searches pivoted by facility against experiment arm."""
    run, exp = _experiment(spark, root)
    return portfolio_searches(exp, run.raw("spots"), run.as_of, run.home_tz, max_rows=REPORT_ROWS, max_cols=REPORT_COLS)


# ---------------------------------------------------------------- remit reports

def remit_lines_usd(lines: DataFrame, spots: DataFrame, cities: DataFrame, current: DataFrame, fx: DataFrame,
                    home_tz: str) -> DataFrame:
    """Undeleted remit lines with ``net_remit`` in USD.

    CAD facilities' amounts are divided by the rate of the home-zone date on
    which the reservation was created; a line with any NULL term, or a CAD
    line without a rate, adds nothing.  Repeated identical lines each count.
    """
    currency = spots.select(F.col("parking_spot_id").alias("facility_id"), "city_id").join(
        F.broadcast(cities.select("city_id", "currency_type")), "city_id", "left"
    ).drop("city_id")
    created = current.select(F.col("rental_id").alias("reservation_id"),
                             F.to_date(T.utc_to_zone(F.col("created"), home_tz)).alias("_day"))
    rates = F.broadcast(fx.select(F.col("day").alias("_day"), F.col("cad_exchange_rate").alias("_rate")))
    rows = (
        lines.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
        .join(currency, "facility_id", "left")
        .join(created, "reservation_id", "left")
        .join(rates, "_day", "left")
    )
    total = (F.col("remit") + F.col("manual_adjustment_remit") + F.col("refund_remit")).cast("double")
    net = F.when(F.col("currency_type") == F.lit("cad"), total / F.col("_rate")).otherwise(total)
    return rows.withColumn("net_remit", F.coalesce(net, F.lit(0.0)))


def _remit_of(run: Run) -> DataFrame:
    return remit_lines_usd(run.raw("remit_lines"), run.raw("spots"), run.raw("cities"), latest_rentals_of(run),
                           fx_daily_rates_of(run), run.home_tz)


def _good_purchase(facts: DataFrame) -> Column:
    return (F.col("action_type") == F.lit("PURCHASE")) & F.coalesce(F.col("is_good_rental"), F.lit(False))


def weekly_lines(remit: DataFrame, facts: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    bounds = T.week_bounds(as_of, -4, 0, tz=home_tz)
    good = facts.select(F.col("rental_id").alias("reservation_id"), "is_good_rental")
    return (
        _ids(remit.filter(T.in_range(F.col("effective_date"), (bounds[0].date(), bounds[1].date()))), "facility_id", ids)
        .join(good, "reservation_id", "left")
        .withColumn("effective_week", F.date_format(F.date_trunc("week", "effective_date"), "yyyy-MM-dd"))
    )


def facility_weekly_remit(remit: DataFrame, facts: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Net remit and distinct good purchase reservations per facility and week, four weeks."""
    return weekly_lines(remit, facts, as_of, home_tz, ids).groupBy("facility_id", "effective_week").agg(
        F.sum("net_remit").alias("net_remit"),
        F.count_distinct(F.when(_good_purchase(facts), F.col("reservation_id"))).alias("reservation_count"),
    )


def portfolio_weekly_totals(remit: DataFrame, facts: DataFrame, as_of: dt.datetime, home_tz: str,
                            ids=None) -> DataFrame:
    """Weekly totals across facilities; the distinct reservation count is recomputed, not summed."""
    return weekly_lines(remit, facts, as_of, home_tz, ids).groupBy("effective_week").agg(
        F.sum("net_remit").alias("net_remit"),
        F.count_distinct(F.when(_good_purchase(facts), F.col("reservation_id"))).alias("reservation_count"),
    ).orderBy(F.col("effective_week").desc())


def facility_mtd(remit: DataFrame, spots: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Net remit per facility for last and this month, split at today's day of month."""
    lo, hi = T.month_bounds(as_of, -1, 1, tz=home_tz)
    cut = T.today(as_of, home_tz).day
    rows = _ids(remit.filter(T.in_range(F.col("effective_date"), (lo.date(), hi.date()))), "facility_id", ids)
    cells = rows.groupBy(
        "facility_id", F.date_format("effective_date", "yyyy-MM").alias("effective_month"),
        F.when(F.dayofmonth("effective_date") < cut, "Yes").otherwise("No").alias("before_mtd"),
    ).agg(F.sum("net_remit").alias("net_remit"))
    titles = spots.select(F.col("parking_spot_id").alias("facility_id"), "title")
    return cells.join(titles, "facility_id", "left").select(
        "facility_id", "title", "effective_month", "before_mtd", "net_remit"
    )


def portfolio_mtd_totals(mtd: DataFrame) -> DataFrame:
    """Month-to-date totals across facilities, 'Yes' before 'No' within a month."""
    return mtd.groupBy("effective_month", "before_mtd").agg(F.sum("net_remit").alias("net_remit")).orderBy(
        "effective_month", F.col("before_mtd").desc()
    )


def facility_labels(spots: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Report labels of a facility: opportunity, title, coordinates, and URL-safe and fixed-width forms."""
    opp = linked_opportunities(opportunities).groupBy(F.col("linked_spot_id").alias("facility_id")).agg(
        F.min("opportunity_id").alias("opportunity_id")
    )
    addr = primary_address(spots).select(
        F.col("parking_spot_id").alias("facility_id"), F.col("latitude").alias("location_lat"),
        F.col("longitude").alias("location_lon"), "street_address", F.col("city").alias("city_address"),
    )
    base = spots.select(F.col("parking_spot_id").alias("facility_id"), "title")

    def fixed_width(c: Column) -> Column:
        return F.rpad(F.left(c.cast("string"), F.lit(10)), 10, "0")

    return base.join(opp, "facility_id", "left").join(addr, "facility_id", "left").select(
        "facility_id", "opportunity_id", "title", "location_lat", "location_lon",
        F.replace(F.col("street_address"), F.lit(" "), F.lit("-")).alias("street_address_pw"),
        F.replace(F.col("city_address"), F.lit(" "), F.lit("-")).alias("city_address_pw"),
        fixed_width(F.col("location_lat")).alias("location_lat_pw"),
        fixed_width(F.col("location_lon")).alias("location_lon_pw"),
    )


def portfolio_mtd(mtd: DataFrame, labels: DataFrame) -> DataFrame:
    """Month-to-date net remit pivoted: facility labels against (month, before-today), sorted on column 3."""
    cells = mtd.drop("title").withColumn(
        "month_split", F.concat_ws("|", "effective_month", F.when(F.col("before_mtd") == "Yes", "1-Yes").otherwise("2-No"))
    )
    return ranked_pivot(cells, ["facility_id"], "month_split", "net_remit", sort_col=3).join(labels, "facility_id", "left")


def portfolio_weekly(weekly: DataFrame, labels: DataFrame) -> DataFrame:
    """Weekly net remit and reservations pivoted: facility labels against week, sorted on remit in column 4."""
    return ranked_pivot(weekly, ["facility_id"], "effective_week", "net_remit", sort_col=4).join(labels, "facility_id", "left")


def facility_weekly_remit_job(spark: SparkSession, root: str) -> DataFrame:
    """Net remit and good purchase reservations per facility and week."""
    run = Run.of(spark, root)
    return facility_weekly_remit(_remit_of(run), rental_facts_of(run), run.as_of, run.home_tz)


def portfolio_weekly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly net remit and reservations across all facilities."""
    run = Run.of(spark, root)
    return portfolio_weekly_totals(_remit_of(run), rental_facts_of(run), run.as_of, run.home_tz)


def facility_mtd_job(spark: SparkSession, root: str) -> DataFrame:
    """Net remit per facility for last and this month."""
    run = Run.of(spark, root)
    return facility_mtd(_remit_of(run), run.raw("spots"), run.as_of, run.home_tz)


def portfolio_mtd_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date net remit totals across facilities."""
    return portfolio_mtd_totals(facility_mtd_job(spark, root))


def portfolio_mtd_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date net remit pivot of all facilities."""
    run = Run.of(spark, root)
    return portfolio_mtd(facility_mtd_job(spark, root), facility_labels(run.raw("spots"), run.raw("opportunities")))


def portfolio_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly net remit pivot of all facilities."""
    run = Run.of(spark, root)
    return portfolio_weekly(facility_weekly_remit_job(spark, root),
                            facility_labels(run.raw("spots"), run.raw("opportunities")))


# ---------------------------------------------------------------- utilisation grid

def utilization_grid(slots: DataFrame, as_of: dt.datetime, home_tz: str, ids=None) -> DataFrame:
    """Mean stalls sold and capacity per facility by home weekday and hour, one column per home week."""
    wall = T.week_bounds(as_of, -3, 1, tz=home_tz)
    bounds = (T.utc_of_wall(wall[0], home_tz), T.utc_of_wall(wall[1], home_tz))
    rows = _ids(slots.filter(~F.coalesce(F.col("is_cnp"), F.lit(False)) & T.in_range(F.col("starts"), bounds)),
                "spot_id", ids).withColumn("_home", T.utc_to_zone(F.col("starts"), home_tz))
    sold = F.col("transient_total") - F.col("transient_available")
    cells = rows.groupBy(
        "spot_id",
        F.date_format(F.date_trunc("week", "_home"), "yyyy-MM-dd").alias("starts_week"),
        T.monday_zero_weekday(F.col("_home")).alias("day_of_week_index"),
        F.date_format("_home", "EEEE").alias("day_of_week"),
        F.hour("_home").alias("hour_of_day"),
    ).agg(
        int_mean(F.sum(sold), F.count(sold)).alias("average_inventory_sold"),
        int_mean(F.sum("transient_total"), F.count("transient_total")).alias("average_inventory_total"),
    )
    by_spot = Window.partitionBy("spot_id")
    return cells.withColumn("col_rank", F.dense_rank().over(by_spot.orderBy("starts_week"))).withColumn(
        "row_rank", F.dense_rank().over(by_spot.orderBy("day_of_week_index", "hour_of_day"))
    )


def utilization_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean stalls sold and capacity per facility by home weekday and hour and week."""
    run = Run.of(spark, root)
    return utilization_grid(run.raw("inventory_slots"), run.as_of, run.home_tz)


# ---------------------------------------------------------------- supply alerts

def supply_alerts(current: DataFrame, ledger: DataFrame, facts: DataFrame, spots: DataFrame,
                  opportunities: DataFrame, as_of: dt.datetime, home_tz: str,
                  titles: Sequence[str] | None = None, companies: Sequence[str] | None = None,
                  markets: Sequence[str] | None = None, tags: Sequence[str] | None = None,
                  max_rows: int | None = None) -> DataFrame:
    """Distinct flagged support cases of the past three home weeks and this one, newest first; ``max_rows`` if given."""
    wall = T.week_bounds(as_of, -3, 1, tz=home_tz)
    bounds = (T.utc_of_wall(wall[0], home_tz), T.utc_of_wall(wall[1], home_tz))
    cases = current.select(F.col("rental_id").alias("ledger_id"), F.explode("support_cases").alias("c")).select(
        "ledger_id", F.coalesce("c.legacy_created", "c.created").alias("_case_time"),
        F.coalesce(F.col("c.tag_flagged"), F.lit(False)).alias("_flagged"),
        F.concat(F.col("c.tag_type"), F.lit(" - "), F.col("c.tag_category"), F.lit(" - "), F.col("c.tag_name")).alias("full_tag"),
    ).filter(F.col("_flagged") & T.in_range(F.col("_case_time"), bounds))
    rows = ledger.filter(F.col("reservation_status").isin("valid", "recurrence", "cancelled")).select(
        "ledger_id", "starts", "ends", "parking_spot_id"
    )
    seg = facts.select(F.col("rental_id").alias("ledger_id"), "rental_segment")
    opp = linked_opportunities(opportunities, undeleted_only=False).select(
        F.col("linked_spot_id").alias("parking_spot_id"), "opportunity_id", "market"
    )
    spot = spots.select("parking_spot_id", "title", "company_name")
    rollup = F.when(F.col("rental_segment").isin("Commuter", "Airport"), "Regular Transient") \
        .when(F.col("rental_segment") == "Event", "Event")
    joined = (
        cases.join(rows, "ledger_id").join(seg, "ledger_id", "left").join(spot, "parking_spot_id", "left")
        .join(opp, "parking_spot_id", "left")
    )
    for column, values in (("title", titles), ("company_name", companies), ("market", markets), ("full_tag", tags)):
        if values is not None:
            joined = joined.filter(F.col(column).isin(*values))

    def text(c):
        return F.date_format(T.utc_to_zone(F.col(c), home_tz), TIME_TEXT)

    out = joined.select(
        "opportunity_id", F.col("ledger_id").alias("rental_id"), text("_case_time").alias("case_time"),
        text("starts").alias("starts_time"), text("ends").alias("ends_time"), "title", "parking_spot_id",
        rollup.alias("segment_rollup"), "company_name", "full_tag",
    ).distinct()
    newest = out.orderBy(F.col("case_time").desc(), "rental_id", "opportunity_id", "full_tag")
    return newest.limit(max_rows) if max_rows else newest


def supply_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest flagged support cases with rental, facility and tag details."""
    run = Run.of(spark, root)
    return supply_alerts(current_rentals_of(run), rental_ledger_of(run), rental_facts_of(run), run.raw("spots"),
                         run.raw("opportunities"), run.as_of, run.home_tz, max_rows=REPORT_ROWS)
