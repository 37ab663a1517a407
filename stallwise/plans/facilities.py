"""Facility metrics: sales by period, issue rates, sell-outs, free-stall runs,
opening hours, ratings, rates and monthly inventory.

Each metric gives one row per facility.  Period bounds are literals computed
from ``as_of``; where a filter is on a per-row local time, a UTC range widened
by a day is added so that the scan and the ledger's date partitions prune.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions import time as T
from stallwise.operators.runs import contiguous_runs
from stallwise.plans.common import int_mean, linked_opportunities, spot_zones
from stallwise.plans.context import Run
from stallwise.plans.proximity import spot_neighbors_of
from stallwise.plans.ledger import (
    current_rentals_of,
    latest_ledger_facts_of,
    latest_ledger_of,
    latest_rentals_of,
    ledger_facts_of,
    rental_ledger_of,
)

DAY = dt.timedelta(days=1)
MONEY = "decimal(18,2)"


def _widened_utc(bounds: tuple[dt.datetime, dt.datetime]) -> tuple[dt.datetime, dt.datetime]:
    """A UTC range that surely holds every instant whose wall time in any zone is in ``bounds``."""
    return bounds[0] - DAY, bounds[1] + DAY


def _created_prefilter(bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    lo, hi = _widened_utc(bounds)
    return (
        (F.col("created_date") >= T.ts(lo.date()))
        & (F.col("created_date") <= T.ts(hi.date()))
        & T.in_range(F.col("created"), (lo, hi))
    )


# ---------------------------------------------------------------- period sales

@dataclass(frozen=True)
class SalesPeriod:
    """One preset of ``period_sales``."""

    kind: str            # 'Transient' or 'Monthly'
    good_only: bool
    weeks: tuple[int, int] | None = None   # home-clock week range
    days: tuple[int, int] | None = None    # home-clock day range, bounds shifted to UTC
    no_event: bool = False


SALES_PERIODS = {
    "p4w": SalesPeriod("Transient", True, weeks=(-4, 0), no_event=True),
    "p4w_monthly": SalesPeriod("Monthly", True, weeks=(-4, 0)),
    "p48w": SalesPeriod("Transient", False, weeks=(-8, -4), no_event=True),
    "p48w_monthly": SalesPeriod("Monthly", False, weeks=(-8, -4)),
    "p90d_monthly": SalesPeriod("Monthly", True, days=(-90, 0)),
    "last_year": SalesPeriod("Transient", False, weeks=(-56, -52)),
}


def sales_bounds(period: SalesPeriod, as_of: dt.datetime, home_tz: str) -> tuple[dt.datetime, dt.datetime]:
    if period.weeks is not None:
        return T.week_bounds(as_of, *period.weeks, tz=home_tz)
    lo, hi = T.day_bounds(as_of, *period.days, tz=home_tz)
    return T.utc_of_wall(lo, home_tz), T.utc_of_wall(hi, home_tz)


def local_created() -> Column:
    """Creation time on the facility's clock; NULL, and so outside every period, where its zone is unknown."""
    return T.utc_to_zone(F.col("created"), F.col("timezone"))


def sales_measures(qualifying: Column, no_event: bool) -> dict[str, Column]:
    """Revenue, good rentals, new and repeat customers over the ``qualifying`` ledger rows."""
    good = qualifying & F.col("is_good_rental")
    revenue = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("price"))), F.lit(0)).cast(MONEY)
    measures = {
        "total_gross_revenue": revenue(good),
        "rental_count": F.count_if(good),
        "new_users": F.count_if(qualifying & (F.col("rental_sequence_number") == 1)),
        "new_facility_users": F.count_if(qualifying & (F.col("facility_rental_sequence_number") == 1)),
        "repeat_facility_users": F.count_distinct(
            F.when(qualifying & (F.col("facility_rental_sequence_number") > 1), F.col("renter_id"))),
    }
    if no_event:
        measures["total_gross_revenue_no_event"] = revenue(good & ~F.coalesce(F.col("is_event_rate_rental"), F.lit(False)))
    return measures


def period_sales(ledger_facts: DataFrame, period: SalesPeriod, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Sales measures per facility over a period of local creation time.

    The ledger knows each facility's zone, so rows are combined before the only
    shuffle and a very busy facility loads no task more than others.
    """
    bounds = sales_bounds(period, as_of, home_tz)
    rows = (
        ledger_facts.filter(_created_prefilter(bounds))
        .filter(F.col("transient_or_monthly") == F.lit(period.kind))
    )
    if period.good_only:
        rows = rows.filter(F.col("is_good_rental"))
    measures = sales_measures(F.lit(True), period.no_event)
    return rows.filter(T.in_range(local_created(), bounds)).groupBy("parking_spot_id").agg(
        *[c.alias(name) for name, c in measures.items()])


def period_sales_family(ledger_facts: DataFrame, presets: dict[str, SalesPeriod],
                        as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Several ``period_sales`` presets in one pass: one scan, one aggregation.

    Each preset's measures become columns prefixed with its name; a spot has
    a row when any preset has a qualifying rental.
    """
    bounds = {name: sales_bounds(p, as_of, home_tz) for name, p in presets.items()}
    widened = [_created_prefilter(b) for b in bounds.values()]
    rows = ledger_facts.filter(_any(widened))
    rows = rows.withColumn("_local", local_created())
    aggs, names = [], {}
    for name, p in presets.items():
        q = T.in_range(F.col("_local"), bounds[name]) & (F.col("transient_or_monthly") == F.lit(p.kind))
        if p.good_only:
            q = q & F.col("is_good_rental")
        measures = sales_measures(q, p.no_event)
        names[name] = [f"{name}_{m}" for m in measures]
        aggs += [expr.alias(f"{name}_{m}") for m, expr in measures.items()]
        aggs.append(F.count_if(q).alias(f"_rows_{name}"))
    out = rows.groupBy("parking_spot_id").agg(*aggs)
    # a preset without qualifying rows for the spot shows NULLs, as a per-preset join would
    present = {name: F.col(f"_rows_{name}") > 0 for name in presets}
    cols = ["parking_spot_id"] + [F.when(present[name], F.col(c)).alias(c) for name in presets for c in names[name]]
    return out.filter(_any(list(present.values()))).select(*cols)


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def period_sales_of(run: Run, preset: str) -> DataFrame:
    return period_sales(latest_ledger_facts_of(run), SALES_PERIODS[preset], run.as_of, run.home_tz)


def period_sales_p4w_job(spark: SparkSession, root: str) -> DataFrame:
    """Good transient sales per facility over the past four complete weeks."""
    return period_sales_of(Run.of(spark, root), "p4w")


def period_sales_p4w_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Good monthly sales per facility over the past four complete weeks."""
    return period_sales_of(Run.of(spark, root), "p4w_monthly")


def period_sales_p48w_job(spark: SparkSession, root: str) -> DataFrame:
    """Transient sales per facility eight to four weeks ago, all statuses."""
    return period_sales_of(Run.of(spark, root), "p48w")


def period_sales_p48w_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per facility eight to four weeks ago, all statuses."""
    return period_sales_of(Run.of(spark, root), "p48w_monthly")


def period_sales_p90d_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Good monthly sales per facility over the past 90 days."""
    return period_sales_of(Run.of(spark, root), "p90d_monthly")


def period_sales_last_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Transient sales per facility in the same four weeks a year earlier."""
    return period_sales_of(Run.of(spark, root), "last_year")


def week_vs_prior4(ledger_facts: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Good rentals last week against the mean of the four weeks before."""
    five = T.week_bounds(as_of, -5, 0, tz=home_tz)
    last = T.week_bounds(as_of, -1, 0, tz=home_tz)
    rows = (
        ledger_facts.filter(_created_prefilter(five)).filter(F.col("is_good_rental"))
        .withColumn("_local", local_created())
        .filter(T.in_range(F.col("_local"), five))
    )
    counts = rows.groupBy("parking_spot_id").agg(
        F.count(F.lit(1)).alias("p5w_rental_count"),
        F.count_if(T.in_range(F.col("_local"), last)).alias("pw_rental_count"),
    )
    avg = (F.col("p5w_rental_count") - F.col("pw_rental_count")) / F.lit(4.0)
    return counts.select(
        "parking_spot_id", "p5w_rental_count", "pw_rental_count",
        avg.alias("previous4w_avg_rental_count"),
        F.when(avg != 0, F.col("pw_rental_count") / avg - 1).alias("percent_change_pw_previous4w_rental_count"),
    )


def week_vs_prior4_job(spark: SparkSession, root: str) -> DataFrame:
    """Good rentals last week against the mean of the four weeks before, per facility."""
    run = Run.of(spark, root)
    return week_vs_prior4(ledger_facts_of(run), run.as_of, run.home_tz)


# ---------------------------------------------------------------- issue rate

def flagged_rentals(current: DataFrame) -> DataFrame:
    """Ids of rentals with at least one flagged support case."""
    flagged = F.exists("support_cases", lambda c: F.coalesce(c["tag_flagged"], F.lit(False)))
    return current.filter(flagged).select(F.col("rental_id").alias("ledger_id"), F.lit(True).alias("_flagged"))


def issue_rate(ledger: DataFrame, flagged: DataFrame, bounds: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Rentals with a flagged support case per 1,000 rentals, by start time."""
    rows = ledger.filter(T.in_range(F.col("starts"), bounds)).select("parking_spot_id", "ledger_id")
    per_rental = (
        rows.join(flagged, "ledger_id", "left")
        .groupBy("parking_spot_id", "ledger_id")
        .agg(F.max(F.coalesce("_flagged", F.lit(False))).alias("_flagged"))
    )
    return per_rental.groupBy("parking_spot_id").agg(
        (F.lit(1000.0) * F.count_if("_flagged") / F.count(F.lit(1))).alias("issue_rate")
    )


def issue_rate_family(ledger: DataFrame, flagged: DataFrame,
                      windows: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Several ``issue_rate`` windows in one pass over the ledger; columns ``<name>_issue_rate``."""
    lo, hi = min(b[0] for b in windows.values()), max(b[1] for b in windows.values())
    rows = ledger.filter(T.in_range(F.col("starts"), (lo, hi))).select("parking_spot_id", "ledger_id", "starts")
    per_rental = rows.join(flagged, "ledger_id", "left").groupBy("parking_spot_id", "ledger_id").agg(
        F.max(F.coalesce("_flagged", F.lit(False))).alias("_flagged"),
        *[F.max(T.in_range(F.col("starts"), b)).alias(f"_in_{name}") for name, b in windows.items()],
    )
    aggs = []
    for name in windows:
        n = F.count_if(F.col(f"_in_{name}"))
        aggs.append(F.when(n > 0, F.lit(1000.0) * F.count_if(F.col(f"_in_{name}") & F.col("_flagged")) / n)
                    .alias(f"{name}_issue_rate"))
    return per_rental.groupBy("parking_spot_id").agg(*aggs)


def issue_rate_p4w_job(spark: SparkSession, root: str) -> DataFrame:
    """Support-issue rate per facility over the past four complete UTC weeks."""
    run = Run.of(spark, root)
    return issue_rate(rental_ledger_of(run), flagged_rentals(current_rentals_of(run)),
                      T.week_bounds(run.as_of, -4, 0))


def issue_rate_p48w_job(spark: SparkSession, root: str) -> DataFrame:
    """Support-issue rate per facility over the UTC weeks eight to four ago."""
    run = Run.of(spark, root)
    return issue_rate(rental_ledger_of(run), flagged_rentals(current_rentals_of(run)),
                      T.week_bounds(run.as_of, -8, -4))


# ---------------------------------------------------------------- sell-outs

def _sold_out() -> Column:
    return F.coalesce(F.col("is_unavailable"), F.lit(False)) & (F.col("unavailable_reason") == F.lit("sold out"))


def _not_cnp() -> Column:
    return ~F.coalesce(F.col("is_cnp"), F.lit(False))


def _local_slots(slots: DataFrame, zones: DataFrame, bounds) -> DataFrame:
    """Non-CNP slots whose start, in the facility's zone, falls in ``bounds``."""
    return (
        slots.filter(_not_cnp())
        .filter(T.in_range(F.col("starts"), _widened_utc(bounds)))
        .join(zones.withColumnRenamed("parking_spot_id", "spot_id"), "spot_id", "inner")
        .withColumn("_local", T.utc_to_zone(F.col("starts"), F.col("timezone")))
        .filter(T.in_range(F.col("_local"), bounds))
    )


def _sellout_core(sold: Column) -> list[Column]:
    hours = F.count_if(sold) / F.lit(2.0)
    return [
        hours.alias("total_hours_sold_out"),
        (F.count_if(sold) / F.count_distinct("slot_id")).alias("percent_time_sold_out"),
        (hours > 0).alias("did_sell_out"),
    ]


def sellout_p1w(slots: DataFrame, zones: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Sell-outs and mean capacity per facility over the past seven local days."""
    bounds = T.day_bounds(as_of, -7, 0)
    rows = _local_slots(slots, zones, bounds)
    wd, hr = T.monday_zero_weekday(F.col("_local")), F.hour("_local")
    total = F.col("transient_total")
    daytime = (wd < 5) & (hr >= 7) & (hr < 19)
    weekend = wd >= 5
    sold = _sold_out()
    return rows.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(
        int_mean(F.sum(total), F.count(total)).alias("avg_total_inventory"),
        int_mean(F.sum(F.when(daytime, total)), F.count(F.when(daytime, total)))
        .alias("avg_weekday_daytime_total_inventory"),
        int_mean(F.sum(F.when(weekend, total)), F.count(F.when(weekend, total))).alias("avg_weekend_total_inventory"),
        F.count_distinct(F.when(sold, F.to_date(T.utc_to_zone(F.col("starts"), home_tz))))
        .alias("distinct_days_sold_out"),
        *_sellout_core(sold),
        (F.max(total) == F.min(total)).alias("had_inventory_rules_or_changes"),
    )


def sellout_p4w(slots: DataFrame, zones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sold-out days, weeks, hours and share, and peak sold and capacity, over four local weeks."""
    bounds = T.week_bounds(as_of, -4, 0)
    rows = _local_slots(slots, zones, bounds)
    sold = _sold_out()
    day = F.to_date("_local")
    wd = T.monday_zero_weekday(F.col("_local"))
    total, sold_n = F.col("transient_total"), F.col("transient_total") - F.col("transient_available")
    return rows.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(
        F.count_distinct(F.when(sold, day)).alias("distinct_days_sold_out"),
        F.count_distinct(F.when(sold & (wd < 5), day)).alias("distinct_days_sold_out_weekday"),
        F.count_distinct(F.when(sold & (wd >= 5), day)).alias("distinct_days_sold_out_weekend"),
        F.count_distinct(F.when(sold, F.date_trunc("week", "_local"))).alias("distinct_weeks_sold_out"),
        *_sellout_core(sold),
        F.max(sold_n).alias("max_inventory_sold"),
        F.max(F.when(sold, sold_n)).alias("max_inventory_sold_when_sold_out"),
        F.max(total).alias("max_inventory_cap"),
        (F.max(total) != F.min(total)).alias("had_inventory_rules_or_changes"),
    )


def sellout_p8w(slots: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Sold-out days, weeks, hours and share over eight complete home-time weeks."""
    bounds = T.week_bounds(as_of, -8, 0, tz=home_tz)
    rows = (
        slots.filter(_not_cnp())
        .filter(T.in_range(F.col("starts"), _widened_utc(bounds)))
        .withColumn("_home", T.utc_to_zone(F.col("starts"), home_tz))
        .filter(T.in_range(F.col("_home"), bounds))
    )
    sold = _sold_out()
    return rows.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(
        F.count_distinct(F.when(sold, F.to_date("_home"))).alias("distinct_days_sold_out"),
        F.count_distinct(F.when(sold, F.date_trunc("week", "_home"))).alias("distinct_weeks_sold_out"),
        *_sellout_core(sold),
    )


def sellout_family(slots: DataFrame, zones: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """:func:`sellout_p1w`, :func:`sellout_p4w` and :func:`sellout_p8w` in one pass over the slots.

    Columns start with ``p1w_``, ``p4w_inventory_`` and ``p8w_inventory_``.  Days and weeks sold out are bits of
    a long value, which merge by OR before the shuffle; copies of a slot meet before slots are counted.
    """
    week, month = T.day_bounds(as_of, -7, 0), T.week_bounds(as_of, -4, 0)
    home_weeks = T.week_bounds(as_of, -8, 0, tz=home_tz)
    bounds = {"p1w": week, "p4w_inventory": month, "p8w_inventory": home_weeks}
    local, home = F.col("_local"), F.col("_home")
    rows = (
        slots.filter(_not_cnp())
        .filter(T.in_range(F.col("starts"), _widened_utc((min(b[0] for b in bounds.values()), max(b[1] for b in bounds.values())))))
        .join(zones.withColumnRenamed("parking_spot_id", "spot_id"), "spot_id", "left")
        .withColumn("_local", T.utc_to_zone(F.col("starts"), F.col("timezone")))
        .withColumn("_home", T.utc_to_zone(F.col("starts"), home_tz))
        .select("spot_id", "slot_id", "_local", "_home", F.coalesce(_sold_out(), F.lit(False)).alias("_sold"), F.col("transient_total").alias("_total"),
                (F.col("transient_total") - F.col("transient_available")).alias("_taken"),
                *[F.coalesce(T.in_range(home if name == "p8w_inventory" else local, b), F.lit(False)).alias(f"_in_{name}")
                  for name, b in bounds.items()])
        .filter(" OR ".join(f"_in_{name}" for name in bounds))
    )
    sold, total, taken = F.col("_sold"), F.col("_total"), F.col("_taken")
    weekend = F.weekday(local) >= 5
    daytime = ~weekend & (F.hour(local) >= 7) & (F.hour(local) < 19)

    def days(time: Column, first: dt.datetime) -> Column:
        """The bit of a time's day, counted from the day before ``first``: home days can begin one earlier than local ones."""
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.date_diff(time, T.ts(first.date() - DAY)))

    # Each measure of a slot: the rows it reads, their value, and how values merge.
    measures: dict[str, tuple[Column, Callable]] = {}
    for name in bounds:
        inside = F.col(f"_in_{name}")
        measures |= {
            f"{name}_slots": (inside.cast("int"), F.max),
            f"{name}_sold": ((inside & sold).cast("long"), F.sum),
            f"{name}_days": (F.when(inside & sold, days(local if name == "p4w_inventory" else home, bounds[name][0])), F.bit_or),
        }
        if name != "p8w_inventory":
            measures |= {f"{name}_most": (F.when(inside, total), F.max), f"{name}_least": (F.when(inside, total), F.min)}
    for part, rule in (("all", F.lit(True)), ("daytime", daytime), ("weekend", weekend)):
        chosen = F.when(F.col("_in_p1w") & rule, total)
        measures |= {f"{part}_total": (chosen, F.sum), f"{part}_rows": (chosen.isNotNull().cast("long"), F.sum)}
    measures |= {"taken": (F.when(F.col("_in_p4w_inventory"), taken), F.max),
                 "taken_sold_out": (F.when(F.col("_in_p4w_inventory") & sold, taken), F.max)}

    by_slot = rows.groupBy("spot_id", "slot_id").agg(*[merge(value).alias(m) for m, (value, merge) in measures.items()])
    # A slot counts once however many copies it has; a slot without id counts for none.
    merged = by_slot.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(*[
        F.count_if((F.col(m) == 1) & F.col("slot_id").isNotNull()).alias(m) if m.endswith("_slots") else merge(m).alias(m)
        for m, (_, merge) in measures.items()],
        *[F.max(f"{name}_slots").alias(f"{name}_any") for name in bounds])

    def count_bits(name: str, weekdays: range = range(7)) -> Column:
        """Days sold out that are among ``weekdays``; the first bit is the day before the period's first."""
        first = (bounds[name][0] - DAY).weekday()
        wanted = sum(1 << i for i in range(63) if (first + i) % 7 in weekdays)
        return F.coalesce(F.bit_count(F.col(f"{name}_days").bitwiseAND(F.lit(wanted))), F.lit(0)).cast("long")

    def count_weeks(name: str, weeks: int) -> Column:
        held = [F.col(f"{name}_days").bitwiseAND(F.lit(0b1111111 << 1 + 7 * n)) != 0 for n in range(weeks)]
        return sum((F.coalesce(h.cast("long"), F.lit(0)) for h in held), F.lit(0).cast("long"))

    def core(name: str) -> dict[str, Column]:
        n = F.col(f"{name}_sold")
        return {"total_hours_sold_out": n / F.lit(2.0), "percent_time_sold_out": n / F.nullif(F.col(f"{name}_slots"), F.lit(0)), "did_sell_out": n > 0}

    results = {
        "p1w": {
            "avg_total_inventory": int_mean(F.col("all_total"), F.col("all_rows")),
            "avg_weekday_daytime_total_inventory": int_mean(F.col("daytime_total"), F.col("daytime_rows")),
            "avg_weekend_total_inventory": int_mean(F.col("weekend_total"), F.col("weekend_rows")),
            "distinct_days_sold_out": count_bits("p1w"),
            **core("p1w"),
            "had_inventory_rules_or_changes": F.col("p1w_most") == F.col("p1w_least"),
        },
        "p4w_inventory": {
            "distinct_days_sold_out": count_bits("p4w_inventory"),
            "distinct_days_sold_out_weekday": count_bits("p4w_inventory", range(5)),
            "distinct_days_sold_out_weekend": count_bits("p4w_inventory", range(5, 7)),
            "distinct_weeks_sold_out": count_weeks("p4w_inventory", 4),
            **core("p4w_inventory"),
            "max_inventory_sold": F.col("taken"),
            "max_inventory_sold_when_sold_out": F.col("taken_sold_out"),
            "max_inventory_cap": F.col("p4w_inventory_most"),
            "had_inventory_rules_or_changes": F.col("p4w_inventory_most") != F.col("p4w_inventory_least"),
        },
        "p8w_inventory": {
            "distinct_days_sold_out": count_bits("p8w_inventory"),
            "distinct_weeks_sold_out": count_weeks("p8w_inventory", 8),
            **core("p8w_inventory"),
        },
    }
    # A facility without a slot in a period has no values for it.
    return merged.select("parking_spot_id", *[
        F.when(F.col(f"{name}_any") == 1, value).alias(f"{name}_{column}") for name, columns in results.items() for column, value in columns.items()])


def sellout_p1w_job(spark: SparkSession, root: str) -> DataFrame:
    """Sell-outs and capacity per facility over the past seven local days."""
    run = Run.of(spark, root)
    return sellout_p1w(run.raw("inventory_slots"), spot_zones(run.raw("spots"), run.raw("cities")),
                       run.as_of, run.home_tz)


def sellout_p4w_job(spark: SparkSession, root: str) -> DataFrame:
    """Sell-outs and peaks per facility over the past four complete local weeks."""
    run = Run.of(spark, root)
    return sellout_p4w(run.raw("inventory_slots"), spot_zones(run.raw("spots"), run.raw("cities")), run.as_of)


def sellout_p8w_job(spark: SparkSession, root: str) -> DataFrame:
    """Sell-outs per facility over the past eight complete home-time weeks."""
    run = Run.of(spark, root)
    return sellout_p8w(run.raw("inventory_slots"), run.as_of, run.home_tz)


# ---------------------------------------------------------------- free-stall runs

@dataclass(frozen=True)
class Daypart:
    """One preset of ``stall_availability``."""

    weeks: tuple[int, int]
    weekdays: tuple[int, ...]          # Monday = 0
    hours: tuple[int, int] | None      # inclusive local hour band; None = all hours
    min_hours: int
    airport: bool = False
    block_hours: int | None = None     # airport: weight runs by hours div block


DAYPARTS = {
    "commuter": Daypart((-1, 0), (0, 1, 2, 3, 4), (6, 18), 12),
    "commuter_p4w": Daypart((-4, 0), (0, 1, 2, 3, 4), (6, 18), 12),
    "weekend_morning": Daypart((-1, 0), (5, 6), (7, 14), 6),
    "weekend_evening": Daypart((-1, 0), (4, 5, 6), (19, 23), 5),
    "airport": Daypart((-1, 0), tuple(range(7)), None, 120, airport=True, block_hours=120),
}

SLOT = dt.timedelta(minutes=30)


def stall_availability(slots: DataFrame, spots: DataFrame, zones: DataFrame, part: Daypart,
                       as_of: dt.datetime, airport_spots: DataFrame | None = None) -> DataFrame:
    """Stalls reliably free per facility: runs of consecutive free half-hours in a daypart.

    A run's first slot is left out of its mean and minimum, and its hours are
    ``slots div 2``; runs shorter than ``min_hours`` do not count.
    """
    bounds = T.week_bounds(as_of, *part.weeks)
    reasons = ["", "outside operation hours"] if part.airport else [""]
    free = (
        _not_cnp()
        & (F.col("transient_available") > 0)
        & ((F.col("is_unavailable") == F.lit(False)) | F.col("unavailable_reason").isin(*reasons))
    )
    aliases = spots.filter(F.col("actual_spot_id").isNotNull()).select(F.col("parking_spot_id").alias("spot_id"))
    rows = (
        slots.filter(free).filter(T.in_range(F.col("starts"), _widened_utc(bounds)))
        .join(aliases, "spot_id", "left_anti")
    )
    if airport_spots is not None:
        rows = rows.join(airport_spots.select(F.col("parking_spot_id").alias("spot_id")), "spot_id", "left_semi")
    rows = (
        rows.join(zones.withColumnRenamed("parking_spot_id", "spot_id"), "spot_id", "inner")
        .withColumn("_local", T.utc_to_zone(F.col("starts"), F.col("timezone")))
        .filter(T.in_range(F.col("_local"), bounds))
        .filter(T.monday_zero_weekday(F.col("_local")).isin(*part.weekdays))
    )
    if part.hours is not None:
        rows = rows.filter(F.hour("_local").between(*part.hours))
    runs = contiguous_runs(rows, ["spot_id"], "starts", SLOT, "slot_id", "_run", "_first")
    avail = F.when(~F.col("_first"), F.col("transient_available"))
    per_run = runs.groupBy("spot_id", "_run").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("_hours"),
        int_mean(F.sum(avail), F.count(avail)).alias("_mean"),
        F.min(avail).cast("long").alias("_min"),
    ).filter(F.col("_hours") >= part.min_hours)
    weight = (F.col("_hours") / part.block_hours).cast("long") if part.block_hours else F.lit(1)
    return per_run.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(
        F.sum(weight * F.col("_mean")).cast("long").alias("est_avg_stalls_available"),
        F.sum(weight * F.col("_min")).cast("long").alias("est_min_stalls_available"),
    )


def stall_availability_family(slots: DataFrame, spots: DataFrame, zones: DataFrame, parts: dict[str, Daypart],
                              as_of: dt.datetime, airports: DataFrame) -> DataFrame:
    """Several ``stall_availability`` presets in one pass.

    Each kept slot is tagged with the presets whose daypart it falls in and
    replicated once per tag; runs are found in one window over (spot, preset)
    and the per-preset sums become columns prefixed with the preset name.
    """
    spans = [T.week_bounds(as_of, *p.weeks) for p in parts.values()]
    lo, hi = min(b[0] for b in spans), max(b[1] for b in spans)
    base_free = _not_cnp() & (F.col("transient_available") > 0)
    aliases = spots.filter(F.col("actual_spot_id").isNotNull()).select(F.col("parking_spot_id").alias("spot_id"))
    airport_flags = airports.select(F.col("parking_spot_id").alias("spot_id"), F.lit(True).alias("_airport"))
    rows = (
        slots.filter(base_free).filter(T.in_range(F.col("starts"), _widened_utc((lo, hi))))
        .join(aliases, "spot_id", "left_anti")
        .join(airport_flags, "spot_id", "left")
        .join(zones.withColumnRenamed("parking_spot_id", "spot_id"), "spot_id", "inner")
        .withColumn("_local", T.utc_to_zone(F.col("starts"), F.col("timezone")))
    )
    tags = []
    for name, part in parts.items():
        reasons = ["", "outside operation hours"] if part.airport else [""]
        q = (
            T.in_range(F.col("_local"), T.week_bounds(as_of, *part.weeks))
            & T.monday_zero_weekday(F.col("_local")).isin(*part.weekdays)
            & ((F.col("is_unavailable") == F.lit(False)) | F.col("unavailable_reason").isin(*reasons))
        )
        if part.hours is not None:
            q = q & F.hour("_local").between(*part.hours)
        if part.airport:
            q = q & F.coalesce(F.col("_airport"), F.lit(False))
        tags.append(F.when(q, F.lit(name)))
    tagged = rows.withColumn("_preset", F.explode(F.array(*tags))).filter(F.col("_preset").isNotNull())
    runs = contiguous_runs(tagged, ["spot_id", "_preset"], "starts", SLOT, "slot_id", "_run", "_first")
    avail = F.when(~F.col("_first"), F.col("transient_available"))
    per_run = runs.groupBy("spot_id", "_preset", "_run").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("_hours"),
        int_mean(F.sum(avail), F.count(avail)).alias("_mean"),
        F.min(avail).cast("long").alias("_min"),
    )
    aggs = []
    for name, part in parts.items():
        keep = (F.col("_preset") == F.lit(name)) & (F.col("_hours") >= part.min_hours)
        weight = (F.col("_hours") / part.block_hours).cast("long") if part.block_hours else F.lit(1)
        aggs += [
            F.sum(F.when(keep, weight * F.col("_mean"))).cast("long").alias(f"{name}_est_avg_stalls_available"),
            F.sum(F.when(keep, weight * F.col("_min"))).cast("long").alias(f"{name}_est_min_stalls_available"),
            F.count_if(keep).alias(f"_kept_{name}"),
        ]
    out = per_run.groupBy(F.col("spot_id").alias("parking_spot_id")).agg(*aggs)
    kept = {name: F.col(f"_kept_{name}") > 0 for name in parts}
    cols = ["parking_spot_id"] + [
        F.when(kept[name], F.col(f"{name}_{m}")).alias(f"{name}_{m}")
        for name in parts for m in ("est_avg_stalls_available", "est_min_stalls_available")
    ]
    return out.filter(_any(list(kept.values()))).select(*cols)


def airport_spots(opportunities: DataFrame) -> DataFrame:
    """Spots named by an airport opportunity."""
    return (
        linked_opportunities(opportunities, undeleted_only=False)
        .filter(F.col("is_airport") == F.lit(True))
        .select(F.col("linked_spot_id").alias("parking_spot_id")).distinct()
    )


def stall_availability_of(run: Run, preset: str) -> DataFrame:
    part = DAYPARTS[preset]
    return stall_availability(
        run.raw("inventory_slots"), run.raw("spots"), spot_zones(run.raw("spots"), run.raw("cities")), part,
        run.as_of, airport_spots(run.raw("opportunities")) if part.airport else None,
    )


def stall_availability_commuter_job(spark: SparkSession, root: str) -> DataFrame:
    """Stalls reliably free for commuters last week."""
    return stall_availability_of(Run.of(spark, root), "commuter")


def stall_availability_commuter_p4w_job(spark: SparkSession, root: str) -> DataFrame:
    """Stalls reliably free for commuters over the past four weeks."""
    return stall_availability_of(Run.of(spark, root), "commuter_p4w")


def stall_availability_weekend_morning_job(spark: SparkSession, root: str) -> DataFrame:
    """Stalls reliably free on weekend mornings last week."""
    return stall_availability_of(Run.of(spark, root), "weekend_morning")


def stall_availability_weekend_evening_job(spark: SparkSession, root: str) -> DataFrame:
    """Stalls reliably free on Friday to Sunday evenings last week."""
    return stall_availability_of(Run.of(spark, root), "weekend_evening")


def stall_availability_airport_job(spark: SparkSession, root: str) -> DataFrame:
    """Long-stay stalls free at airport facilities last week."""
    return stall_availability_of(Run.of(spark, root), "airport")


# ---------------------------------------------------------------- opening hours

def opening_hours_class(spots: DataFrame) -> DataFrame:
    """Weekday and weekend opening-hours class per facility, from its own hours list (no shuffle)."""
    h = F.col("hours")
    undeleted = F.filter(h, lambda x: x["deleted"] == F.lit(False))

    def is_full(x):
        return (x["deleted"] == F.lit(False)) & (x["start_time"] == "00:00:00") & (x["end_time"] == "00:00:00")

    def full(s, e):
        return F.exists(h, lambda x: is_full(x) & (x["start_dow"] == s) & (x["end_dow"] == e))

    all_full = F.forall(undeleted, is_full)
    start_sum = F.aggregate(undeleted, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x["start_dow"], F.lit(0)))
    end_sum = F.aggregate(undeleted, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x["end_dow"], F.lit(0)))

    def starts_on(days):
        return F.exists(h, lambda x: x["start_dow"].isin(*days))

    weekend = (
        F.when(full(0, 0) | (full(5, 6) & full(6, 0)) | (all_full & (start_sum == 11) & (end_sum == 6)), "24/2")
        .when(starts_on((5, 6)), "Weekends - Limited Hours")
        .otherwise("Weekends - Closed")
    )
    weekday = (
        F.when(
            full(0, 0) | (full(0, 1) & full(1, 2) & full(2, 3) & full(3, 4) & full(4, 5))
            | (all_full & (start_sum == 10) & (end_sum == 15)),
            "24/5",
        )
        .when(starts_on((0, 1, 2, 3, 4)), "Weekdays - Limited Hours")
        .otherwise("Weekdays - Closed")
    )
    return spots.filter(F.size(undeleted) > 0).select(
        "parking_spot_id", weekend.alias("weekend_hoo"), weekday.alias("weekday_hoo")
    )


def opening_hours_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Opening-hours class of each facility."""
    return opening_hours_class(Run.of(spark, root).raw("spots"))


# ---------------------------------------------------------------- reviews and ratings

def consistent_reviews(current: DataFrame) -> DataFrame:
    """Distinct review rows of reservations whose non-NULL ratings all agree (no shuffle)."""
    ratings = F.array_distinct(F.filter(F.transform("reviews", lambda r: r["star_rating"]), lambda x: x.isNotNull()))
    return (
        current.filter(F.size(ratings) == 1)
        .select(F.col("rental_id").alias("reservation_id"), F.explode(F.array_distinct("reviews")).alias("r"))
        .select("reservation_id", "r.star_rating", "r.created")
    )


def consistent_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct review rows of reservations with agreeing ratings."""
    return consistent_reviews(current_rentals_of(Run.of(spark, root)))


def star_ratings(reviews: DataFrame, ledger: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Mean star rating per facility, overall and over the past four home-time weeks."""
    bounds = T.week_bounds(as_of, -4, 0, tz=home_tz)
    recent = T.in_range(T.utc_to_zone(F.col("created"), home_tz), bounds)
    rated = reviews.join(
        ledger.select(F.col("ledger_id").alias("reservation_id"), "parking_spot_id"), "reservation_id", "inner"
    )
    return rated.groupBy("parking_spot_id").agg(
        F.avg(F.col("star_rating").cast("double")).alias("avg_star_rating"),
        F.avg(F.when(recent, F.col("star_rating").cast("double"))).alias("p4w_avg_star_rating"),
    )


def star_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean star rating per facility."""
    run = Run.of(spark, root)
    return star_ratings(consistent_reviews(latest_rentals_of(run)), latest_ledger_of(run), run.as_of, run.home_tz)


# ---------------------------------------------------------------- rates and inventory

RULE_SHARES = 16


def enabled_monthly_rules(spots: DataFrame) -> DataFrame:
    return spots.select("parking_spot_id", "status", "city_id", F.explode("monthly_rules").alias("m")).filter(
        F.col("m.rule_status") == F.lit("enabled")
    )


def monthly_inventory(spots: DataFrame, cities: DataFrame, ledger_facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Month-to-date good rentals, latest booking and remaining inventory per enabled monthly rule.

    Rentals of one rule are counted in ``RULE_SHARES`` shares by ledger id, then
    added up, so a very busy rule is not one task's work.
    """
    share = F.pmod(F.xxhash64("ledger_id"), F.lit(RULE_SHARES)).alias("_share")
    rules = (
        enabled_monthly_rules(spots).filter(F.col("status") == F.lit("on_sales_allowed"))
        .join(F.broadcast(cities.select("city_id", "timezone")), "city_id", "left")
        .select("parking_spot_id", "timezone", F.col("m.rule_id").alias("rule_id"),
                F.col("m.max_quantity").alias("max_quantity"), F.col("m.recurrable").alias("recurrable"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(RULE_SHARES - 1).cast("long"))).alias("_share"))
    )
    good = ledger_facts.filter(F.col("is_good_rental")).select(
        "rule_id", share, "ledger_id", F.col("starts").alias("_starts"), F.col("created").alias("_created")
    )
    now_local = T.utc_to_zone(T.ts(as_of), F.col("timezone"))
    month_lo = F.date_trunc("month", now_local).cast("timestamp_ntz")
    month_hi = F.add_months(month_lo, 1).cast("timestamp_ntz")
    local_start = T.utc_to_zone(F.col("_starts"), F.col("timezone"))
    in_month = (local_start >= month_lo) & (local_start < month_hi)
    rule = ["rule_id", "parking_spot_id", "max_quantity", "recurrable"]
    shares = rules.join(good, ["rule_id", "_share"], "left").groupBy(*rule, "_share").agg(
        F.count_distinct(F.when(in_month, F.col("ledger_id"))).alias("_n"),
        F.max(T.utc_to_zone(F.col("_created"), F.col("timezone"))).alias("_latest"),
    )
    agg = shares.groupBy(*rule).agg(F.sum("_n").alias("mtd_rental_count"), F.max("_latest").alias("latest_booking"))
    recurrable = F.coalesce(F.col("recurrable"), F.lit(False))
    q, n = F.col("max_quantity").cast("long"), F.col("mtd_rental_count")
    return agg.select(
        "rule_id", "parking_spot_id", "max_quantity",
        F.when(recurrable, "Recurrable").otherwise("Nonrecurrable").alias("rate_type"),
        "mtd_rental_count", "latest_booking",
        F.when(recurrable, q).otherwise(q + n).alias("total_monthly_inventory"),
        F.when(recurrable, F.greatest(q - n, F.lit(0).cast("long"))).otherwise(q).alias("remaining_inventory"),
    )


def monthly_inventory_of(run: Run) -> DataFrame:
    return monthly_inventory(run.raw("spots"), run.raw("cities"), ledger_facts_of(run), run.as_of)


def monthly_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly parking inventory per enabled rule at on-sale facilities."""
    return monthly_inventory_of(Run.of(spark, root))


def has_monthly_inventory(monthly: DataFrame) -> DataFrame:
    return monthly.filter(F.col("total_monthly_inventory") > 0).select("parking_spot_id").distinct()


def has_monthly_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with an enabled monthly rule that still has inventory."""
    return has_monthly_inventory(monthly_inventory_of(Run.of(spark, root)))


def has_monthly_rates(spots: DataFrame) -> DataFrame:
    return spots.filter(F.exists("monthly_rules", lambda r: r["rule_status"] == F.lit("enabled"))).select(
        "parking_spot_id"
    )


def has_monthly_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with at least one enabled monthly rate rule."""
    return has_monthly_rates(Run.of(spark, root).raw("spots"))


def has_transient_rates(spots: DataFrame) -> DataFrame:
    return spots.filter(F.exists("rate_rules", lambda r: r["rule_status"] == F.lit(0))).select("parking_spot_id")


def has_transient_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with at least one active transient rate rule."""
    return has_transient_rates(Run.of(spark, root).raw("spots"))


def has_event_rates(spots: DataFrame, venue_events: DataFrame, tiers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Facilities with an enabled event rule for a venue or for a catalog event after ``as_of``, or with undeleted tiered event prices."""
    rules = spots.select("parking_spot_id", F.explode("event_rules").alias("r")).filter(
        F.col("r.rule_status") == F.lit("enabled")
    )
    by_venue = rules.filter(F.col("r.destination_id").isNotNull()).select("parking_spot_id")
    upcoming = venue_events.filter((F.col("source") == F.lit("catalog")) & (F.col("starts") > T.ts(as_of))).select(
        F.col("event_id").alias("_event_id")
    )
    by_event = rules.join(upcoming, F.col("r.event_id") == F.col("_event_id"), "left_semi").select("parking_spot_id")
    priced = tiers.filter(~F.col("deleted")).select(F.col("facility_id").alias("parking_spot_id"))
    by_tier = spots.select("parking_spot_id").join(priced, "parking_spot_id", "left_semi")
    return by_venue.unionByName(by_event).unionByName(by_tier).distinct()


def has_event_rates_of(run: Run) -> DataFrame:
    return has_event_rates(run.raw("spots"), run.raw("venue_events"), run.raw("tiered_event_rates"), run.as_of)


def has_event_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities selling event parking."""
    return has_event_rates_of(Run.of(spark, root))


def live_rate_count(spots: DataFrame, as_of: dt.datetime, home_tz: str) -> DataFrame:
    """Distinct transient rate rules live now (home wall time to the minute) per facility."""
    now = T.wall_time(as_of, home_tz).replace(second=0, microsecond=0)
    live = F.filter(
        "rate_rules",
        lambda r: (r["rule_status"] == 0) & (r["group_status"] == F.lit("enabled")) & (r["starts"] < T.ts(now))
        & (r["ends"].isNull() | (T.ts(now) <= r["ends"])),
    )
    ids = F.array_distinct(F.filter(F.transform(live, lambda r: r["rule_id"]), lambda x: x.isNotNull()))
    return spots.select("parking_spot_id", F.size(ids).cast("long").alias("enabled_rates")).filter(
        F.col("enabled_rates") > 0
    )


def live_rate_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of transient rate rules live now per facility."""
    run = Run.of(spark, root)
    return live_rate_count(run.raw("spots"), run.as_of, run.home_tz)


def primary_address(spots: DataFrame) -> DataFrame:
    """The lowest-id address of each facility, from its own list (no shuffle)."""
    first = F.array_min(F.filter("addresses", lambda a: a["address_id"].isNotNull()))
    best = F.coalesce(first, F.try_element_at("addresses", F.lit(1)))
    return spots.filter(F.size("addresses") > 0).select("parking_spot_id", best.alias("a")).select(
        "parking_spot_id", "a.address_id", "a.latitude", "a.longitude", "a.street_address", "a.city"
    )


def primary_address_job(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's primary street address and coordinates."""
    return primary_address(Run.of(spark, root).raw("spots"))


def first_last_sale(ledger_facts: DataFrame) -> DataFrame:
    return ledger_facts.filter(F.col("is_good_rental")).groupBy("parking_spot_id").agg(
        F.min("created").alias("first_rental_created"), F.max("created").alias("last_rental_created")
    )


def first_last_sale_job(spark: SparkSession, root: str) -> DataFrame:
    """Creation times of each facility's earliest and latest good rental."""
    return first_last_sale(ledger_facts_of(Run.of(spark, root)))


# ---------------------------------------------------------------- neighbour revenue

NEIGHBOR_MILES = 0.25
QUARTILE_NAMES = ("upper", "upper_mid", "lower_mid", "lower")


def neighbor_revenue(neighbors: DataFrame, spots: DataFrame, ledger_facts: DataFrame, as_of: dt.datetime,
                     home_tz: str, max_miles: float = NEIGHBOR_MILES) -> DataFrame:
    """Mean past-four-week good transient revenue of on-sale neighbours, overall and by revenue quartile.

    Revenue is summed per neighbour spot before it meets the pairs, so each
    spot's rentals are counted once however many opportunity pairs name it.
    """
    wall = T.week_bounds(as_of, -4, 0, tz=home_tz)
    bounds = (T.utc_of_wall(wall[0], home_tz), T.utc_of_wall(wall[1], home_tz))
    on_sale = spots.filter(F.col("status") == F.lit("on_sales_allowed")).select(F.col("parking_spot_id").alias("comp"))
    pairs = (
        neighbors.filter((F.col("distance_miles") <= max_miles) & F.col("origin_parking_spot_id").isNotNull())
        .select(F.col("origin_parking_spot_id").alias("parking_spot_id"), F.col("comp_parking_spot_id").alias("comp"))
        .join(on_sale, "comp", "left_semi").distinct()
    )
    rows = ledger_facts.filter(_created_prefilter(bounds)).filter(
        (F.col("transient_or_monthly") == F.lit("Transient")) & T.in_range(F.col("created"), bounds)
    )
    per_comp = (
        rows.select(F.col("parking_spot_id").alias("comp"), "ledger_id", "price", "is_good_rental").distinct()
        .groupBy("comp").agg(F.coalesce(F.sum(F.when(F.col("is_good_rental"), F.col("price"))), F.lit(0))
                             .cast("double").alias("revenue"))
    )
    ranked = pairs.join(per_comp, "comp").withColumn(
        "_q", F.ntile(4).over(Window.partitionBy("parking_spot_id").orderBy(F.col("revenue").desc(), "comp"))
    )
    return ranked.groupBy("parking_spot_id").agg(
        F.avg("revenue").alias("total_microclimate_average"),
        *[F.avg(F.when(F.col("_q") == i + 1, F.col("revenue"))).alias(f"{n}_microclimate_average")
          for i, n in enumerate(QUARTILE_NAMES)],
    )


def neighbor_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean revenue of nearby on-sale facilities, overall and by quartile."""
    run = Run.of(spark, root)
    return neighbor_revenue(spot_neighbors_of(run, NEIGHBOR_MILES), run.raw("spots"), latest_ledger_facts_of(run, numbered=False), run.as_of, run.home_tz)
