"""Keep the stored ledger up to date by rewriting only the days that new rental exports touch.

The ledger is stored in parts, one for each creation date.  A catch-up reads the exports that came
after the last one it took in, builds the ledger rows of their rentals, and replaces the days
on which these rentals had or have rows.  Days whose exchange rate has changed since are
replaced too.  The new days and how far exports were taken in are committed by one file,
so a stop leaves the ledger as it was before.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.time import ts
from stallwise.sources.store import committed_parts, read_parts, replace_parts

DAY = "created_date"


class CatchUp(NamedTuple):
    """The ledger after a catch-up, and one row for each day on which a touched rental had or has a ledger row."""

    ledger: DataFrame
    days: DataFrame


def _on(days: set[dt.date | None]) -> Column:
    """Whether a row's day is one of ``days``; None stands for rows without a day."""
    named = F.coalesce(F.col(DAY).isin(*[ts(d) for d in days if d is not None]), F.lit(False))
    return named | F.col(DAY).isNull() if None in days else named


def _days(rows: DataFrame) -> set[dt.date | None]:
    return {r[DAY] for r in rows.select(DAY).distinct().collect()}


def _of(rows: DataFrame, rentals: DataFrame, how: str) -> DataFrame:
    """Ledger ``rows`` that belong to ``rentals`` (``left_semi``), or do not (``left_anti``)."""
    ids = rentals.select(F.col("rental_id").alias("_rental_id"))
    return rows.join(ids, F.col("original_rental_id") == F.col("_rental_id"), how)


def day_report(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """``ledger_date``, ``touched_rentals``, ``rows_before`` and ``rows_after`` of each day with a row of a touched rental."""
    rows = before.select(DAY, "original_rental_id", F.lit(0).alias("_after")).unionByName(after.select(DAY, "original_rental_id", F.lit(1).alias("_after")))
    rentals = _of(rows, touched, "left_semi").groupBy(DAY, "original_rental_id").agg(F.lit(1).alias("_one"))
    counts = rows.groupBy(F.col(DAY).alias("_day")).agg(F.count_if(F.col("_after") == 0).alias("rows_before"), F.count_if(F.col("_after") == 1).alias("rows_after"))
    days = rentals.groupBy(F.col(DAY).alias("ledger_date")).agg(F.count(F.lit(1)).alias("touched_rentals"))
    return days.join(counts, F.col("ledger_date").eqNullSafe(F.col("_day"))).select("ledger_date", "touched_rentals", "rows_before", "rows_after")


def catch_up(location: str, exports: DataFrame, to_ledger: Callable[[DataFrame], DataFrame], rates: DataFrame,
             basis: str, inputs: str = "", whole: bool = False) -> CatchUp:
    """Take the rental ``exports`` that are new into the ledger stored at ``location``.

    ``to_ledger`` makes ledger rows from exports, and ``rates`` are the daily exchange rates it uses.  The
    ledger is built anew if it does not exist yet, if ``whole``, if ``basis`` (whatever else
    ledger rows depend on) has changed, or if an export arrived that is older than those already
    taken in.  If ``inputs`` are those of the last time, nothing is read at all.
    """
    spark = exports.sparkSession
    last = json.loads(committed_parts(spark, location).note or "{}")
    rows = to_ledger(exports)
    stored = read_parts(spark, location, rows.schema, DAY)
    if last and not whole and inputs and inputs == last["inputs"]:
        return CatchUp(stored, day_report(stored, stored, exports.limit(0)))

    since = F.lit(last.get("until")).cast("timestamp_ntz")
    found = exports.agg(F.max("exported_at").cast("string").alias("until"), F.count(F.lit(1)).alias("exports"),
                        F.count_if(F.col("exported_at") <= since).alias("known")).first()
    daily = {str(r["day"]): r["cad_exchange_rate"] for r in rates.collect()}  # one row a day
    note = json.dumps({"basis": basis, "inputs": inputs, "until": found["until"], "exports": found["exports"], "rates": daily})
    if whole or not last or last["basis"] != basis or last["exports"] != found["known"]:
        ledger = replace_parts(rows, location, DAY, None, [DAY, "ledger_id"], note)
        return CatchUp(ledger, day_report(stored, ledger, exports))

    new = exports.where(F.col("exported_at") > since)
    repriced = {dt.date.fromisoformat(d) for d in {*daily, *last["rates"]} if daily.get(d) != last["rates"].get(d)}
    repriced &= _days(stored) if repriced else set()
    rebuilt, latest = new.select("rental_id"), new
    if repriced:  # rentals of these days are built again from all their exports
        rebuilt = rebuilt.unionByName(stored.where(_on(repriced)).select(F.col("original_rental_id").alias("rental_id"))).distinct()
        latest = exports.join(rebuilt, "rental_id", "left_semi")
    fresh = to_ledger(latest)
    days = repriced | _days(_of(stored, new, "left_semi").select(DAY).unionByName(_of(fresh, new, "left_semi").select(DAY)))
    rows = _of(stored.where(_on(days)), rebuilt, "left_anti").unionByName(fresh.where(_on(days)))
    ledger = replace_parts(rows, location, DAY, sorted(days, key=str), [DAY, "ledger_id"], note)
    return CatchUp(ledger, day_report(stored.where(_on(days)), ledger.where(_on(days)), new))
