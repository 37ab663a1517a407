"""The reservation ledger and the rental-grain tables everything else reads.

Order of building: current rentals (latest export of each rental), daily
exchange rates, the fee summary, the ledger (one row per one-off rental and per
monthly recurrence, money in USD and local currency), and rental facts (good
flag, event-rate flag, kind and per-renter order).  Current rentals, the
ledger and the facts are stored tables; later jobs read the stored copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions import time as T
from stallwise.operators.sequence import sequence_number
from stallwise.plans.context import Run, code_digest
from stallwise.plans.upkeep import CatchUp, catch_up

# Fee item types summed per rental; the first is the rental's own price item.
FEE_TYPES = ("rental", "reservation_fee", "blanket_fee", "oversize_fee", "airport_fee", "airport_tax")
REMIT_FEE_TYPES = tuple(t for t in FEE_TYPES if t != "blanket_fee")
RECURRENCE_ID_OFFSET = 1_000_000_000
LIVE_STATUSES = ("valid", "recurrence")

CURRENT_COLUMNS = ["rental_id", "parking_spot_id", "renter_id", "created", "starts", "ends",
                   "reservation_status", "payment_status", "exported_at", "deliveries", "versions"]


# ---------------------------------------------------------------- current rentals

def current_rentals_table(rentals: DataFrame) -> DataFrame:
    """Latest export of each rental with all its columns, plus delivery counts and ``created_date``.

    One shuffle on ``rental_id``: the export order, the row count and the
    count of distinct export times all come from windows over that partition.
    """
    by_rental = Window.partitionBy("rental_id")
    newest_first = by_rental.orderBy(F.col("exported_at").desc())
    new_version = F.coalesce(F.lag("exported_at").over(newest_first) != F.col("exported_at"), F.lit(True))
    return (
        rentals.withColumn("_rn", F.row_number().over(newest_first))
        .withColumn("_new_version", new_version.cast("long"))
        .withColumn("deliveries", F.count(F.lit(1)).over(by_rental))
        .withColumn("versions", F.sum("_new_version").over(by_rental))
        .withColumn("created_date", F.to_date("created"))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_new_version")
    )


def current_rentals_of(run: Run) -> DataFrame:
    """The stored current rentals, in order of creation, so that jobs over recent weeks skip the files of older ones."""
    return run.stored("current_rentals", lambda: current_rentals_table(run.raw("rentals")), spread_by=["created_date", "rental_id"])


def latest_rentals_of(run: Run) -> DataFrame:
    """Current rentals for jobs that need few columns: the stored table if this run has it, else derived from the exports.

    Spark then shuffles only the columns that a job selects, while storing the table shuffles and writes all.
    """
    return current_rentals_of(run) if run.is_stored("current_rentals") else current_rentals_table(run.raw("rentals"))


def current_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each rental: the latest export, with delivery counts."""
    return current_rentals_of(Run.of(spark, root)).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- exchange rates

def fx_daily_rates(fx_quotes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """CAD per USD by day: the mean over both feeds, then the last quoted day's
    rate carried forward to the day before ``as_of`` + 7 days."""
    rate = (
        F.when(F.col("feed") == "forex", F.col("usd_cad"))
        .when(F.col("feed") == "forex_real", F.col("cad") * F.try_divide(F.lit(1.0), F.col("usd")))
    )
    daily = (
        fx_quotes.filter(F.col("feed").isin("forex", "forex_real"))
        .groupBy(F.col("exchange_date").alias("day"))
        .agg(F.avg(rate).alias("cad_exchange_rate"))
    )
    horizon = T.today(as_of) + dt.timedelta(days=6)
    last = daily.agg(F.max_by(F.struct("day", "cad_exchange_rate"), "day").alias("l")).select("l.*")
    carried = last.filter(F.date_add("day", 1) <= T.ts(horizon)).select(
        F.explode(F.sequence(F.date_add("day", 1), T.ts(horizon))).alias("day"), "cad_exchange_rate"
    )
    return daily.unionByName(carried)


def fx_daily_rates_of(run: Run) -> DataFrame:
    return run.stored("fx_daily_rates", lambda: fx_daily_rates(run.raw("fx_quotes"), run.as_of))


def fx_daily_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily CAD per USD rate from the two quote feeds."""
    return fx_daily_rates_of(Run.of(spark, root))


# ---------------------------------------------------------------- fee summary

def _sum_items(items: Column, item_type: str, field: str) -> Column:
    """Sum of ``field`` over list elements of one type; NULL if none is non-NULL."""
    chosen = F.filter(items, lambda x: (x["item_type"] == F.lit(item_type)) & x[field].isNotNull())
    total = F.aggregate(
        chosen,
        F.lit(None).cast("decimal(38,2)"),
        lambda acc, x: (F.coalesce(acc, F.lit(0).cast("decimal(38,2)")) + x[field]).cast("decimal(38,2)"),
    )
    return total.cast("decimal(18,2)")


def _fee_name(item_type: str, kind: str) -> str:
    return f"rental_item_{kind}" if item_type == "rental" else f"{item_type}_{kind}"


def fee_sums(items: Column) -> dict[str, Column]:
    """Per-type base and remit sums of a rental's fee items, and the totals, by output name."""
    base = {t: _sum_items(items, t, "base_amount") for t in FEE_TYPES}
    remit = {t: _sum_items(items, t, "remit_amount") for t in REMIT_FEE_TYPES}
    zero = F.lit(0).cast("decimal(18,2)")

    def total(cols):
        acc = None
        for c in cols:
            term = F.coalesce(c, zero)
            acc = term if acc is None else acc + term
        return acc.cast("decimal(18,2)")

    out = {_fee_name(t, "base"): base[t] for t in FEE_TYPES}
    out.update({_fee_name(t, "remit"): remit[t] for t in REMIT_FEE_TYPES})
    out["checkout_price"] = total(base.values())
    out["gmv_true"] = total(base[t] for t in FEE_TYPES if t != "blanket_fee")
    out["full_remit"] = total(remit.values())
    return out


def has_fee_summary(rental_type: Column, items: Column) -> Column:
    """Non-monthly rentals with at least one ``rental`` item get a fee summary."""
    return (
        rental_type.isNotNull()
        & (rental_type != F.lit("monthly"))
        & F.exists(items, lambda x: x["item_type"] == F.lit("rental"))
    )


def rental_fee_summary(current: DataFrame) -> DataFrame:
    """Fee sums by item type per non-monthly rental; a per-row job with no shuffle."""
    return current.filter(has_fee_summary(F.col("rule_type_title"), F.col("fee_items"))).select(
        "rental_id", *[c.alias(n) for n, c in fee_sums(F.col("fee_items")).items()]
    )


def rental_fee_summary_of(run: Run) -> DataFrame:
    return run.stored("rental_fee_summary", lambda: rental_fee_summary(current_rentals_of(run)))


def rental_fee_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Fee sums by item type, checkout price, true gross value and full remit per rental."""
    return rental_fee_summary_of(Run.of(spark, root))


# ---------------------------------------------------------------- ledger

LEDGER_COLUMNS = ["ledger_id", "original_rental_id", "recurrence_number", "parking_spot_id", "renter_id",
                  "rule_id", "partner_id", "created", "starts", "ends", "reservation_status",
                  "payment_status", "currency_type", "checkout_price", "local_checkout_price",
                  "remit_amount", "local_remit_amount", "price"]
# Fees and cancellations of a ledger row; amounts in USD have a twin in local currency.
FEE_AMOUNTS = ("payment_processor_fee", "credit_used", "discount_amount", "facility_fee_amount")
CANCELLATION_COLUMNS = ["cancellation_source", "cancellation_reason", "cancellation_reason_for_operator",
                        "cancellation_reason_category", "refund_timestamp", "cancellation_created",
                        "subscription_status"]
DETAIL_COLUMNS = ["recurrence_id", *[c for a in FEE_AMOUNTS for c in (a, f"local_{a}")], *CANCELLATION_COLUMNS]


def _by_starts(a: Column, b: Column) -> Column:
    """Comparator ordering recurrences by start, missing starts last."""
    sa, sb = a["starts"], b["starts"]
    return (
        F.when(sa.isNull() & sb.isNull(), 0)
        .when(sa.isNull(), 1)
        .when(sb.isNull(), -1)
        .when(sa < sb, -1)
        .when(sa > sb, 1)
        .otherwise(0)
    )


def with_fee_totals(rentals: DataFrame) -> DataFrame:
    """Rentals with the two sums that the ledger needs in place of their fee items.

    Done before the latest exports are found, it keeps the lists of items out of the shuffle.
    """
    sums = fee_sums(F.col("fee_items"))
    summary_on = has_fee_summary(F.col("rule_type_title"), F.col("fee_items"))
    return rentals.select("*", F.when(summary_on, sums["blanket_fee_base"]).alias("_blanket"),
                          F.when(summary_on, sums["gmv_true"]).alias("_gmv_true")).drop("fee_items")


def rental_ledger(current: DataFrame, spots: DataFrame, cities: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """One row per one-off rental and per monthly recurrence."""
    return ledger_rows(with_fee_totals(current), spots, cities, fx_daily)


def ledger_rows(current: DataFrame, spots: DataFrame, cities: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """The ledger of current rentals :func:`with_fee_totals`.

    Each rental is read once and gives its own row, if it is a one-off, and those of its recurrences, which
    are numbered by sorting the rental's own list, so numbering needs no shuffle.  The only
    joins are to the facility's currency and zone and to the day's rate (a
    calendar-bounded table, broadcast).  A recurrence shows cancellation
    details only if it was cancelled itself.
    """
    recurrence = current.schema["recurrences"].dataType.elementType
    entry = f"array<struct<_pos:int,r:{recurrence.simpleString()}>>"
    own = F.when(F.col("subscription_id").isNull(), F.array(F.struct(F.lit(None).cast("int").alias("_pos"), F.lit(None).cast(recurrence).alias("r"))))
    recurring = F.when(F.size("recurrences") > 0, F.transform(F.array_sort("recurrences", _by_starts), lambda r, i: F.struct(i.alias("_pos"), r.alias("r"))))
    entries = F.concat(*[F.coalesce(e.cast(entry), F.array().cast(entry)) for e in (own, recurring)])
    one_off, first, cancelled = F.col("_pos").isNull(), F.col("_pos") == 0, F.col("r.recurrence_status") == F.lit("cancelled")

    def either(column: str, of_recurrence: Column | None = None) -> Column:
        """A rental's own value for a one-off, else its recurrence's."""
        return F.when(one_off, F.col(column)).otherwise(F.col(f"r.{column}") if of_recurrence is None else of_recurrence).alias(column)

    rows = current.select("*", F.inline(entries)).select(
        F.when(one_off | first, F.col("rental_id")).otherwise(F.col("r.recurrence_id") + F.lit(RECURRENCE_ID_OFFSET)).alias("ledger_id"),
        (F.col("_pos") + 1).cast("int").alias("recurrence_number"),
        either("created"), either("starts"), either("ends"),
        either("reservation_status", F.when(first, F.col("r.recurrence_status")).when(cancelled, F.lit("cancelled")).otherwise(F.lit("recurrence"))),
        either("payment_status"), either("price").alias("_raw_price"), either("remit_amount").alias("_raw_remit"),
        either("rule_type_title", F.lit("monthly")), F.when(one_off, F.col("event_id")).alias("event_id"),
        either("payment_processor_fee"), F.col("r.recurrence_id").alias("recurrence_id"),
        *[F.when(one_off | cancelled, F.col(c)).alias(c) for c in ("cancellation_source", "refund_timestamp")],
        *[either(f"cancellation_{c}", F.when(cancelled, F.col(f"r.cancellation.{c}"))) for c in ("reason", "reason_for_operator", "reason_category")],
        F.col("r.cancellation.created").alias("cancellation_created"),
        F.when(~one_off, F.col("reservation_status")).alias("subscription_status"),
        "parking_spot_id", "renter_id", "rule_id", "partner_id", "search_id", "rental_segment", "device_segment", "is_bulk_purchase",
        *FEE_AMOUNTS[1:], F.col("rental_id").alias("original_rental_id"), "_blanket", "_gmv_true",
    )
    places = cities.select("city_id", "currency_type").join(
        T.cities_with_zone(cities).select("city_id", "timezone"), "city_id", "left"
    )
    currency = spots.select("parking_spot_id", "city_id").join(F.broadcast(places), "city_id", "left").drop("city_id")
    rates = F.broadcast(fx_daily.select(F.col("day").alias("_day"), F.col("cad_exchange_rate").alias("_rate")))
    joined = (
        rows.join(currency, "parking_spot_id", "left")
        .withColumn("_day", F.to_date("created"))
        .join(rates, "_day", "left")
    )
    is_cad = F.col("currency_type") == F.lit("cad")

    def usd(c):
        return F.when(is_cad, c.cast("double") / F.col("_rate")).otherwise(c.cast("double"))

    return joined.select(
        "ledger_id", "original_rental_id", "recurrence_number", "parking_spot_id", "renter_id",
        "rule_id", "partner_id", "created", "starts", "ends", "reservation_status", "payment_status",
        "currency_type",
        usd(F.col("_raw_price")).alias("checkout_price"),
        F.col("_raw_price").alias("local_checkout_price"),
        usd(F.col("_raw_remit")).alias("remit_amount"),
        F.col("_raw_remit").alias("local_remit_amount"),
        F.when(F.col("_blanket").isNotNull(), F.col("_gmv_true")).otherwise(F.col("_raw_price"))
        .cast("decimal(18,2)").alias("price"),
        "rule_type_title", "event_id", "search_id", "rental_segment", "device_segment", "is_bulk_purchase", "timezone",
        "recurrence_id", *[usd(F.col(a)).alias(a) for a in FEE_AMOUNTS], *[F.col(a).alias(f"local_{a}") for a in FEE_AMOUNTS],
        *CANCELLATION_COLUMNS,
        F.col("_day").alias("created_date"),
    )


def catch_up_ledger(location: str, exports: DataFrame, spots: DataFrame, cities: DataFrame, fx_daily: DataFrame,
                    inputs: str = "", whole: bool = False, current: DataFrame | None = None) -> CatchUp:
    """Take new rental exports into the ledger stored at ``location``, partitioned by UTC creation date.

    ``current``, if given, are the current rentals of all ``exports``, which are then not sought again.
    """
    places = spots.select(F.xxhash64("parking_spot_id", "city_id").alias("h")).unionByName(
        cities.select(F.xxhash64("city_id", "currency_type", "timezone").alias("h")))
    digest = places.agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()[0]

    def to_ledger(rows: DataFrame) -> DataFrame:
        latest = current_rentals_table(with_fee_totals(rows)) if current is None or rows is not exports else with_fee_totals(current)
        return ledger_rows(latest, spots, cities, fx_daily)

    return catch_up(location, exports, to_ledger, fx_daily,
                    f"{code_digest()} {digest}", inputs, whole)


def _caught_up(run: Run, whole: bool = False) -> CatchUp:
    inputs = f"{run.as_of} {run.inputs('rentals', 'spots', 'cities', 'fx_quotes')}"
    current = current_rentals_of(run) if run.is_stored("current_rentals") else None
    return catch_up_ledger(run.location("rental_ledger"), run.raw("rentals"), run.raw("spots"), run.raw("cities"), fx_daily_rates_of(run), inputs, whole,
                           current)


def rental_ledger_of(run: Run) -> DataFrame:
    """The stored ledger with all exports taken in; one ledger serves all run times."""
    return run.kept("rental_ledger", lambda whole: _caught_up(run, whole).ledger)


def latest_ledger_of(run: Run) -> DataFrame:
    """The ledger for jobs that need few columns, stored or derived like :func:`latest_rentals_of`."""
    if run.is_stored("rental_ledger"):
        return rental_ledger_of(run)
    stored = run.is_stored("current_rentals")
    current = with_fee_totals(current_rentals_of(run)) if stored else current_rentals_table(with_fee_totals(run.raw("rentals")))
    return ledger_rows(current, run.raw("spots"), run.raw("cities"), fx_daily_rates_of(run))


def ledger_catch_up_job(spark: SparkSession, root: str) -> DataFrame:
    """Take the exports that arrived since the last run into the stored ledger; report the days this touched."""
    return _caught_up(Run.of(spark, root)).days


def rental_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Multi-currency reservation ledger."""
    return rental_ledger_of(Run.of(spark, root)).select(*LEDGER_COLUMNS)


def ledger_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Fees, credit, discounts, refunds and cancellation details of every ledger row."""
    return rental_ledger_of(Run.of(spark, root)).select("ledger_id", "original_rental_id", *DETAIL_COLUMNS)


# ---------------------------------------------------------------- event-rate rentals and facts

def is_event_rate(breakdown_types: Column) -> Column:
    return F.coalesce(F.array_contains(breakdown_types, F.lit("event")), F.lit(False))


def event_rate_rentals(current: DataFrame) -> DataFrame:
    """Ids of rentals whose price breakdown has an ``event`` line."""
    return current.filter(is_event_rate(F.col("breakdown_types"))).select("rental_id")


def event_rate_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids of rentals booked at an event rate."""
    return event_rate_rentals(current_rentals_of(Run.of(spark, root)))


FACT_COLUMNS = ["rental_id", "renter_id", "parking_spot_id", "rental_created", "is_good_rental",
                "is_event_rate_rental", "rental_sequence_number", "facility_rental_sequence_number",
                "transient_or_monthly", "rental_length_hours", "rental_segment", "device_segment"]


def rental_flags(current: DataFrame) -> DataFrame:
    """Rental facts that each rental shows by itself: all but its place in the renter's order."""
    return current.select(
        "rental_id", "renter_id", "parking_spot_id",
        F.col("created").alias("rental_created"),
        (F.col("reservation_status") == F.lit("valid")).alias("is_good_rental"),
        is_event_rate(F.col("breakdown_types")).alias("is_event_rate_rental"),
        F.when(F.col("rule_type_title") == F.lit("monthly"), F.lit("Monthly"))
        .otherwise(F.lit("Transient")).alias("transient_or_monthly"),
        (F.timestamp_diff("MICROSECOND", F.col("starts"), F.col("ends")) / F.lit(3.6e9))
        .alias("rental_length_hours"),
        "rental_segment", "device_segment", "partner_id", "is_bulk_purchase",
    )


def rental_facts(current: DataFrame) -> DataFrame:
    """Rental-grain flags and per-renter order of good rentals.

    Sequence numbers are positions among the renter's good rentals (and, for
    the facility number, among those at the same spot) by creation time, then
    id; they are computed skew-safe, bucketed by creation day.
    """
    base = rental_flags(current)
    order = [F.col("rental_created"), F.col("rental_id")]
    day = F.to_date("rental_created")
    seq = sequence_number(base, ["renter_id", "is_good_rental"], day, order, "_renter_seq")
    seq = sequence_number(seq, ["renter_id", "parking_spot_id", "is_good_rental"], day, order, "_spot_seq", counted=base)
    good = F.col("is_good_rental")
    return seq.select(
        *[c for c in base.columns if c not in ("partner_id", "is_bulk_purchase")],
        F.when(good, F.col("_renter_seq")).alias("rental_sequence_number"),
        F.when(good, F.col("_spot_seq")).alias("facility_rental_sequence_number"),
        "partner_id", "is_bulk_purchase",
    )


def rental_facts_of(run: Run) -> DataFrame:
    return run.stored("rental_facts", lambda: rental_facts(latest_rentals_of(run)))


def latest_facts_of(run: Run, numbered: bool = True) -> DataFrame:
    """Rental facts for jobs that need few columns, stored or derived like :func:`latest_rentals_of`; sequence numbers only if ``numbered``."""
    if run.is_stored("rental_facts"):
        return rental_facts_of(run)
    return (rental_facts if numbered else rental_flags)(latest_rentals_of(run))


def rental_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rental-grain flags and sequence numbers."""
    return rental_facts_of(Run.of(spark, root)).select(*FACT_COLUMNS)


def ledger_with_facts(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Ledger rows joined to their rental facts on ``ledger_id = rental_id``.

    Later recurrences carry ids of their own and find no facts, so they drop,
    as every facility metric expects.  Fee and cancellation details stay in the ledger.
    """
    keep = facts.select(
        F.col("rental_id").alias("ledger_id"), "is_good_rental", "is_event_rate_rental",
        *[c for c in ("rental_sequence_number", "facility_rental_sequence_number") if c in facts.columns], "transient_or_monthly",
        "rental_created",
    )
    return ledger.drop(*DETAIL_COLUMNS).join(keep, "ledger_id", "inner")


def ledger_facts_of(run: Run) -> DataFrame:
    """Stored ledger-with-facts in order of creation date; period filters of the facility metrics skip its files."""
    return run.stored(
        "ledger_facts",
        lambda: ledger_with_facts(rental_ledger_of(run), rental_facts_of(run)),
        spread_by=["created_date", "ledger_id"],
    )


def latest_ledger_facts_of(run: Run, numbered: bool = True) -> DataFrame:
    """Ledger-with-facts for a job that reads few of its columns once, derived like :func:`latest_rentals_of`.

    A run that has stored it, or the ledger, has many such jobs and stores this table too.
    """
    if run.is_stored("ledger_facts") or run.is_stored("rental_ledger"):
        return ledger_facts_of(run)
    return ledger_with_facts(latest_ledger_of(run), latest_facts_of(run, numbered))


# ---------------------------------------------------------------- recent rentals and local times

RECENT_COLUMNS = ["rental_id", "parking_spot_id", "renter_id", "created", "starts", "ends", "price",
                  "reservation_status", "payment_status", "search_id", "rule_type_title", "event_id",
                  "partner_id", "timezone"]


def recent_rentals(current: DataFrame, spots: DataFrame, cities: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rentals created in the eight complete UTC weeks before ``as_of``, with their zone.

    The weeks begin at midnight, so the creation date alone decides; Parquet skips files by dates, not by zoneless times.
    """
    first, end = T.week_bounds(as_of, -8, 0)
    zone = spots.select("parking_spot_id", "city_id").join(
        F.broadcast(cities.select("city_id", "timezone")), "city_id", "inner"
    )
    return (
        current.filter(T.in_range(F.col("created_date"), (first.date(), end.date())))
        .join(zone, "parking_spot_id", "inner")
        .select(*RECENT_COLUMNS)
    )


def recent_rentals_of(run: Run) -> DataFrame:
    """Stored by itself: eight weeks of a few columns, which the pricing jobs read several times."""
    return run.stored("recent_rentals", lambda: recent_rentals(latest_rentals_of(run), run.raw("spots"), run.raw("cities"), run.as_of))


def recent_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    """Rentals of the last eight complete UTC weeks with their facility's zone."""
    return recent_rentals_of(Run.of(spark, root))


def rental_local_times(recent: DataFrame) -> DataFrame:
    """Local start, creation and end of recent rentals in the five US reporting zones."""
    tz = F.col("timezone")
    supported = tz.isin(*T.US_REPORTING_ZONES)

    def local(c):
        return F.when(supported, T.utc_to_zone(F.col(c), tz)).alias(f"{c}_local")

    return recent.select("rental_id", "timezone", local("starts"), local("created"), local("ends"))


def rental_local_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Local wall-clock times of recent rentals."""
    run = Run.of(spark, root)
    return rental_local_times(recent_rentals(latest_rentals_of(run), run.raw("spots"), run.raw("cities"), run.as_of))
