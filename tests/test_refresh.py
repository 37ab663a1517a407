"""The full refresh: shared tables come first, the others are built side by side."""

import threading

from conftest import data_dir
from stallwise.plans import refresh


def test_models_are_built_side_by_side_after_the_shared_ones(spark, monkeypatch):
    both, built = threading.Barrier(2, timeout=120), []

    def job(name, rows, wait=False):
        def build(session, root):
            if wait:
                both.wait()  # fails unless the other model is being built as well
            built.append(name)
            return session.range(rows)
        return name, build

    monkeypatch.setattr(refresh, "MODEL_JOBS", [job("one", 3, True), job("two", 4, True), job("rental_ledger", 2), job("current_rentals", 1)])
    counts = refresh.full_model_refresh_job(spark, data_dir("sf0.001") + "/./.")  # a run of its own
    assert [tuple(r) for r in counts.collect()] == [("one", 3), ("two", 4), ("rental_ledger", 2), ("current_rentals", 1)]
    assert built[:2] == ["current_rentals", "rental_ledger"] and set(built[2:]) == {"one", "two"}
