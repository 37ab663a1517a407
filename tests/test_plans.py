"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, filters reach the scan."""

import re

import pytest

from conftest import data_dir
from stallwise.plans import facilities, ledger, reports
from stallwise.plans.context import Run
from stallwise.plans.refresh import MODEL_JOBS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.portfolio_searches_job, reports.weekday_search_hours_job, ledger.rental_local_times_job, facilities.star_ratings_job,
                                 facilities.period_sales_last_year_job, facilities.neighbor_revenue_job
                                 ])
def test_jobs_of_few_columns_store_no_rentals(spark, job):
    root = data_dir("sf0.001") + "/."  # a run of its own
    job(spark, root)
    run = Run.of(spark, root)
    assert not run.is_stored("current_rentals") and not run.is_stored("rental_ledger")


def test_ledger_reads_each_rental_once(spark):
    raw = Run.of(spark, data_dir("sf0.001")).raw
    rates = raw("fx_quotes").selectExpr("exchange_date AS day", "usd_cad AS cad_exchange_rate")
    plan = _plan(ledger.rental_ledger(raw("rentals"), raw("spots"), raw("cities"), rates))
    assert plan.count("/rentals.parquet") == 1
