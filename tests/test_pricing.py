"""Prices, growth, matching and pivots on small hand-made tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from stallwise.plans import  reports
from stallwise.plans.ledger import current_rentals_of

AS_OF = dt.datetime(2026, 6, 10, 17)
MAY = dt.datetime(2026, 5, 20)


def test_search_pivot_ranks_by_the_first_arm_and_trims_on_request(spark):
    noon = dt.datetime(2026, 5, 20, 12)
    cells = [(1, "Experiment", 5), (1, "Control", 90), (2, "Experiment", 7), (3, "Control", 50)]
    experiment = spark.createDataFrame([(f, arm, n, noon) for f, arm, n in cells],
                                       "facility_id LONG, experiment_or_control STRING, search_count LONG, requested_time_starts TIMESTAMP_NTZ")
    spots = spark.createDataFrame([(1, None, 9), (2, "b", None), (3, "c", None)], "parking_spot_id LONG, title STRING, experiment_rule_group_id LONG")
    pivot = lambda **limits: {(r.facility_id, r.experiment_or_control): (r.search_count, r.row_rank) for r in
                              reports.portfolio_searches(experiment, spots, AS_OF, "America/Chicago", **limits).collect()}
    assert pivot() == {(1, "Experiment"): (5, 2), (1, "Control"): (90, 2), (2, "Experiment"): (7, 1), (3, "Control"): (50, 3)}
    assert {f for f, _ in pivot(max_rows=1)} < {1, 2, 3}
