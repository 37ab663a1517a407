"""The wide facility profile: one row per spot assembled from the facility metrics.

Every part is one row per spot and hash-partitioned by spot after its own
aggregation, so the chain of left joins lines up part by part.  Flags named
``has_*`` and ``*_active_location`` mean that the part has a row for the
spot; other gaps stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions import time as T
from stallwise.plans import facilities as M
from stallwise.plans.common import spot_zones
from stallwise.plans.context import Run
from stallwise.plans.history import ever_integrated, first_on_sale, status_intervals_of
from stallwise.plans.ledger import latest_ledger_of, latest_rentals_of, ledger_facts_of
from stallwise.plans.proximity import spot_neighbors_of


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.select("parking_spot_id").distinct().withColumn(name, F.lit(True))


def facility_facts(run: Run) -> DataFrame:
    """About ninety columns per spot from sales, sell-outs, availability, rates, hours, ratings, status and neighbours."""
    spots, cities, slots = run.raw("spots"), run.raw("cities"), run.raw("inventory_slots")
    zones = spot_zones(spots, cities)
    lf, ledger, current = ledger_facts_of(run), latest_ledger_of(run), latest_rentals_of(run)
    flagged = M.flagged_rentals(current)
    monthly = M.monthly_inventory_of(run)
    last_status = status_intervals_of(run).filter(F.col("status_end_date").isNull()).select(
        F.col("facility_id").alias("parking_spot_id"), F.col("status").alias("current_status"),
        F.col("status_start_date").alias("current_status_since"),
    )
    on_sale = first_on_sale(run.raw("spot_revisions"), spots).select(
        "parking_spot_id", T.utc_to_zone(F.col("first_on_sales_allowed"), run.home_tz).alias("first_on_sales_allowed_home")
    )
    parts = [
        M.period_sales_family(lf, M.SALES_PERIODS, run.as_of, run.home_tz),
        M.week_vs_prior4(lf, run.as_of, run.home_tz),
        M.issue_rate_family(ledger, flagged, {"p4w": T.week_bounds(run.as_of, -4, 0),
                                              "p48w": T.week_bounds(run.as_of, -8, -4)}),
        M.sellout_family(slots, zones, run.as_of, run.home_tz),
        M.stall_availability_family(slots, spots, zones, M.DAYPARTS, run.as_of, M.airport_spots(run.raw("opportunities"))),
        M.opening_hours_class(spots),
        M.star_ratings(M.consistent_reviews(current), ledger, run.as_of, run.home_tz),
        M.neighbor_revenue(spot_neighbors_of(run, M.NEIGHBOR_MILES), spots, lf, run.as_of, run.home_tz),
        monthly.groupBy("parking_spot_id").agg(
            F.sum("total_monthly_inventory").alias("total_monthly_inventory"),
            F.sum("remaining_inventory").alias("remaining_monthly_inventory"),
        ),
        _flag(M.has_monthly_inventory(monthly), "has_monthly_inventory"),
        _flag(M.has_monthly_rates(spots), "has_monthly_rates"),
        _flag(M.has_transient_rates(spots), "has_transient_rates"),
        _flag(M.has_event_rates_of(run), "has_event_rates"),
        M.live_rate_count(spots, run.as_of, run.home_tz),
        M.primary_address(spots).drop("address_id").withColumnRenamed("city", "city_address"),
        M.first_last_sale(lf),
        on_sale,
        _flag(ever_integrated(run.raw("spot_revisions")), "gatelink_active_location"),
        last_status,
    ]
    base = spots.select("parking_spot_id", "title", "status", "company_id", "company_name", "city_id",
                        "actual_spot_id", "owns_images", "experiment_rule_group_id", "created").join(
        F.broadcast(cities.select("city_id", "city", "timezone", "currency_type")), "city_id", "left"
    )
    out = base
    for part in parts:
        out = out.join(part, "parking_spot_id", "left")
    flags = ["has_monthly_inventory", "has_monthly_rates", "has_transient_rates", "has_event_rates",
             "gatelink_active_location"]
    return out.fillna(False, subset=flags)


def facility_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide facility profile."""
    return facility_facts(Run.of(spark, root))
