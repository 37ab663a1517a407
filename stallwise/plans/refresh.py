"""Rebuild runs: the ledger chain, and every model and report in dependency order.

Each rebuilt result is written whole as a stored table (a rerun replaces it)
and the run returns one row per stored table with its row count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.plans import accounts, demand, events, facilities, forecast, history, ledger, pacing, pricing, profile, proximity, quality, renters, reports
from stallwise.plans.context import Run
from stallwise.sources.store import write_table


def _counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables
    ])


def ledger_refresh(run: Run) -> DataFrame:
    """Rebuild exchange rates, fee summary, ledger and rental facts from the raw tables, storing each.

    Every other stored table of the run is rebuilt when it is next read.
    """
    run.forget()
    stored = [
        ("fx_daily_rates", ledger.fx_daily_rates_of(run)),
        ("rental_fee_summary", ledger.rental_fee_summary_of(run)),
        ("rental_ledger", ledger.rental_ledger_of(run)),
        ("rental_facts", ledger.rental_facts_of(run)),
    ]
    visible = {"rental_ledger": ledger.LEDGER_COLUMNS, "rental_facts": ledger.FACT_COLUMNS}
    return _counts([(name, df.select(*visible.get(name, df.columns))) for name, df in stored])


def ledger_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The selective run: rates, fee summary, ledger and rental facts, stored in dependency order."""
    return ledger_refresh(Run.of(spark, root))


# Models and reports in dependency order: ledger chain, proximity, events and
# history, facility metrics, pricing, renter features, reports.
MODEL_JOBS = [
    ("current_rentals", ledger.current_rentals_job),
    ("fx_daily_rates", ledger.fx_daily_rates_job),
    ("rental_fee_summary", ledger.rental_fee_summary_job),
    ("rental_ledger", ledger.rental_ledger_job),
    ("event_rate_rentals", ledger.event_rate_rentals_job),
    ("rental_facts", ledger.rental_facts_job),
    ("ledger_details", ledger.ledger_details_job),
    ("recent_rentals", ledger.recent_rentals_job),
    ("rental_local_times", ledger.rental_local_times_job),
    ("spot_neighbors", proximity.spot_neighbors_job),
    ("opportunity_neighbors", proximity.opportunity_neighbors_job),
    ("venue_neighbors", proximity.venue_neighbors_job),
    ("parent_venue", events.parent_venue_job),
    ("venue_geography", events.venue_geography_job),
    ("parent_event", events.parent_event_job),
    ("partner_event_match", events.partner_event_match_job),
    ("latest_event_forecast", events.latest_event_forecast_job),
    ("status_intervals", history.status_intervals_job),
    ("status_daily", history.status_daily_job),
    ("event_inventory", events.event_inventory_job),
    ("event_outlook", events.event_outlook_job),
    ("deleted_event_bookings", events.deleted_event_bookings_job),
    ("latest_supply_task", history.latest_supply_task_job),
    ("first_on_sale", history.first_on_sale_job),
    ("ever_integrated", history.ever_integrated_job),
    ("period_sales_p4w", facilities.period_sales_p4w_job),
    ("period_sales_p4w_monthly", facilities.period_sales_p4w_monthly_job),
    ("period_sales_p48w", facilities.period_sales_p48w_job),
    ("period_sales_p48w_monthly", facilities.period_sales_p48w_monthly_job),
    ("period_sales_p90d_monthly", facilities.period_sales_p90d_monthly_job),
    ("period_sales_last_year", facilities.period_sales_last_year_job),
    ("sales_backfill", pacing.sales_backfill_job),
    ("facility_pacing", pacing.facility_pacing_job),
    ("week_vs_prior4", facilities.week_vs_prior4_job),
    ("issue_rate_p4w", facilities.issue_rate_p4w_job),
    ("issue_rate_p48w", facilities.issue_rate_p48w_job),
    ("sellout_p1w", facilities.sellout_p1w_job),
    ("sellout_p4w", facilities.sellout_p4w_job),
    ("sellout_p8w", facilities.sellout_p8w_job),
    ("stall_availability_commuter", facilities.stall_availability_commuter_job),
    ("stall_availability_commuter_p4w", facilities.stall_availability_commuter_p4w_job),
    ("stall_availability_weekend_morning", facilities.stall_availability_weekend_morning_job),
    ("stall_availability_weekend_evening", facilities.stall_availability_weekend_evening_job),
    ("stall_availability_airport", facilities.stall_availability_airport_job),
    ("opening_hours_class", facilities.opening_hours_class_job),
    ("consistent_reviews", facilities.consistent_reviews_job),
    ("star_ratings", facilities.star_ratings_job),
    ("neighbor_revenue", facilities.neighbor_revenue_job),
    ("monthly_inventory", facilities.monthly_inventory_job),
    ("has_monthly_inventory", facilities.has_monthly_inventory_job),
    ("has_monthly_rates", facilities.has_monthly_rates_job),
    ("has_transient_rates", facilities.has_transient_rates_job),
    ("has_event_rates", facilities.has_event_rates_job),
    ("live_rate_count", facilities.live_rate_count_job),
    ("primary_address", facilities.primary_address_job),
    ("first_last_sale", facilities.first_last_sale_job),
    ("facility_facts", profile.facility_facts_job),
    ("requested_rate_segment", pricing.requested_rate_segment_job),
    ("rate_segment", pricing.rate_segment_job),
    ("competitive_rates", pricing.competitive_rates_job),
    ("rate_ladder", pricing.rate_ladder_job),
    ("market_growth", pricing.market_growth_job),
    ("online_pricing", pricing.online_pricing_job),
    ("demand_forecast", forecast.demand_forecast_job),
    ("price_experiment", pricing.price_experiment_job),
    ("renter_ltv", renters.renter_ltv_job),
    ("renter_latest_rental", renters.renter_latest_rental_job),
    ("renter_next_rental", renters.renter_next_rental_job),
    ("renter_core_neighborhood", renters.renter_core_neighborhood_job),
    ("renter_last_ended", renters.renter_last_ended_job),
    ("renter_core_payment", renters.renter_core_payment_job),
    ("renter_core_segment", renters.renter_core_segment_job),
    ("renter_credit_balance", renters.renter_credit_balance_job),
    ("renter_pretax", renters.renter_pretax_job),
    ("renter_referrals", renters.renter_referrals_job),
    ("renter_bulk_bookings", renters.renter_bulk_bookings_job),
    ("renter_card_count", renters.renter_card_count_job),
    ("renter_facts", renters.renter_facts_job),
    ("daily_search_demand", reports.daily_search_demand_job),
    ("experiment_split", reports.experiment_split_job),
    ("experiment_facilities", reports.experiment_facilities_job),
    ("weekday_search_hours", reports.weekday_search_hours_job),
    ("weekend_search_hours", reports.weekend_search_hours_job),
    ("portfolio_searches", reports.portfolio_searches_job),
    ("facility_weekly_remit", reports.facility_weekly_remit_job),
    ("portfolio_weekly_totals", reports.portfolio_weekly_totals_job),
    ("portfolio_weekly", reports.portfolio_weekly_job),
    ("facility_mtd", reports.facility_mtd_job),
    ("portfolio_mtd_totals", reports.portfolio_mtd_totals_job),
    ("portfolio_mtd", reports.portfolio_mtd_job),
    ("account_summary", accounts.account_summary_job),
    ("utilization_grid", reports.utilization_grid_job),
    ("supply_alerts", reports.supply_alerts_job),
    ("unmet_demand", demand.unmet_demand_job),
    ("remit_reconciliation", quality.remit_reconciliation_job),
]


#: Tables that most other models read, stored before them: each group needs only the groups before it.
SHARED_FIRST = (("current_rentals", "fx_daily_rates"), ("rental_ledger", "rental_facts"))
#: So many models are built side by side.  One alone leaves most of a cluster idle while it is planned and between its stages.
AT_ONCE = 4


def full_model_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every model and report and store each under its name: shared tables first, then the others side by side.

    Tables that other jobs share are stored by them; the others are written to ``<run folder>/<name>``.
    A rerun replaces each whole.
    """
    run = Run.of(spark, root)
    run.forget()
    base = run.location("models")
    jobs = dict(MODEL_JOBS)

    def store(name: str) -> DataFrame:
        rows = jobs[name](spark, root)
        return rows if run.is_stored(name) else write_table(rows, f"{base}/{name}")

    shared = [[name for name in group if name in jobs] for group in SHARED_FIRST]
    others = [name for name in jobs if not any(name in group for group in shared)]
    stored = {}
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for group in (*shared, others):
            # Each call gets session properties of its own, such as the job group, which Spark changes while it runs.
            calls = [inheritable_thread_target(spark)(partial(store, name)) for name in group]
            stored.update(zip(group, pool.map(lambda call: call(), calls)))
    return _counts([(name, stored[name]) for name in jobs])


def full_model_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Every model and report rebuilt and stored; one row per stored table with its row count."""
    return full_model_refresh(spark, root)
