"""Stored tables across runs: reuse while inputs stay the same, catching up with new exports, and what stays on disk."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from stallwise.plans import ledger
from stallwise.plans.context import Run
from stallwise.sources.store import read_parts, replace_parts, write_table

TABLES = ("rentals", "spots", "cities", "fx_quotes")


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def content(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def exports():
    """A data folder with the rentals of one spring."""
    root = tempfile.mkdtemp(prefix="exports-")
    for name in TABLES:
        table = pq.read_table(f"{data_dir('odd')}/{name}.parquet")
        spring = pc.greater(table["created"], pa.scalar(dt.datetime(2026, 5, 1), table["created"].type)) if name == "rentals" else None
        pq.write_table(table if spring is None else table.filter(spring), f"{root}/{name}.parquet")
    return root


def test_a_later_run_reads_what_an_earlier_one_stored(spark, exports):
    """Each Run stands for an application of its own."""
    place = lambda run: run._place("ledger_facts").rsplit("/", 1)[0], lambda run: run.location("rental_ledger")
    stored = lambda run: set().union(*(files(p(run)) for p in place))
    first = Run(spark, exports)
    rows = content(ledger.ledger_facts_of(first))
    before = stored(first)
    assert before and content(ledger.ledger_facts_of(Run(spark, exports))) == rows
    assert stored(first) == before  # nothing was written
    one = spark.read.parquet(f"{exports}/rentals.parquet").where("subscription_id IS NULL").limit(1)
    later = one.withColumn("rental_id", F.lit(-5).cast("long")).withColumn("exported_at", F.lit("2026-07-01").cast("timestamp_ntz"))
    spark.read.parquet(f"{exports}/rentals.parquet").unionByName(later).write.parquet(f"{exports}/new")
    os.replace(f"{exports}/rentals.parquet", f"{exports}/old")
    os.replace(f"{exports}/new", f"{exports}/rentals.parquet")
    changed = Run(spark, exports)
    assert len(content(ledger.ledger_facts_of(changed))) == len(rows) + 1
    days = {os.path.dirname(f) for f in files(changed.location("rental_ledger")) if "version=2" in f}
    assert len(days) == 1  # of the ledger, the new rental's day alone was written again


def test_catching_up_equals_a_full_rebuild(spark, exports):
    run, place = Run(spark, exports), tempfile.mkdtemp(prefix="ledger-")
    rentals, rest = run.raw("rentals"), (run.raw("spots"), run.raw("cities"))
    rates = ledger.fx_daily_rates_of(run)
    # made-up recurrences without a creation time: days without a date
    no_day = F.transform("recurrences", lambda r: r.withField("created", F.lit(None).cast("timestamp_ntz")))
    rentals = rentals.withColumn("recurrences", F.when(F.col("rental_id") % 7 == 0, no_day).otherwise(F.col("recurrences")))
    whole = lambda rows: ledger.rental_ledger(ledger.current_rentals_table(rows), *rest, rates)
    cut = F.col("exported_at") <= F.lit("2026-05-20").cast("timestamp_ntz")
    before = ledger.catch_up_ledger(place, rentals.where(cut), *rest, rates).ledger
    old = {r["created_date"]: r["count"] for r in before.groupBy("created_date").count().collect()}
    assert content(before) == content(whole(rentals.where(cut)).select(*before.columns)) and None in old
    caught_up = ledger.catch_up_ledger(place, rentals, *rest, rates)
    assert content(caught_up.ledger) == content(whole(rentals).select(*before.columns))

    new = {r["created_date"]: r["count"] for r in caught_up.ledger.groupBy("created_date").count().collect()}
    touched = {r[0] for r in rentals.where(~cut).select("rental_id").distinct().collect()}
    pairs = {(r["created_date"], r["original_rental_id"]) for df in (whole(rentals.where(cut)), whole(rentals)) for r in df.collect()
             if r["original_rental_id"] in touched}
    want = {(d, sum(day == d for day, _ in pairs), old.get(d, 0), new.get(d, 0)) for d, _ in pairs}
    assert {tuple(r) for r in caught_up.days.collect()} == want and 0 < len(want) < len(new)
    assert ledger.catch_up_ledger(place, rentals, *rest, rates).days.count() == 0  # nothing new
    twice = rentals.unionByName(rentals.limit(20))
    again = ledger.catch_up_ledger(place, twice, *rest, rates)
    assert content(again.ledger) == content(caught_up.ledger)

    other = rates.withColumn("cad_exchange_rate", F.when(F.dayofmonth("day") == 3, 9.0).otherwise(F.col("cad_exchange_rate")))
    repriced = ledger.catch_up_ledger(place, twice, *rest, other).ledger
    assert content(repriced) == content(ledger.rental_ledger(ledger.current_rentals_table(rentals), *rest, other).select(*before.columns))


def test_many_rewrites_keep_two_versions(spark):
    """The version before the newest stays, so its readers can finish; what another run wrote stays too."""
    place = tempfile.mkdtemp(prefix="versions-")
    spark.range(3).write.parquet(f"{place}/v=00000001")  # of another run
    spark.createDataFrame([("1",)], "value STRING").coalesce(1).write.text(f"{place}/_commits")
    for n in range(1, 8):
        reader, newest = (newest if n > 1 else None), write_table(spark.range(n).coalesce(1), place)
        assert newest.count() == n and (reader is None or reader.count() == n - 1)
    assert sorted(d for d in os.listdir(place) if d.startswith("v=")) == ["v=00000001", "v=00000007", "v=00000008"]

    place, rows = tempfile.mkdtemp(prefix="parts-"), spark.range(40).selectExpr("id", "if(id < 5, null, id % 4) as part")
    sizes = []
    for n in range(6):
        kept = replace_parts(rows.where("part IS NULL OR part = 1"), place, "part", [None, 1]) if n else replace_parts(rows, place, "part", None)
        assert kept.count() == 40
        sizes.append(len(files(place)))
    assert sizes[-1] == sizes[2]
    assert read_parts(spark, place, rows.schema, "part").where("part IS NULL").count() == 5
