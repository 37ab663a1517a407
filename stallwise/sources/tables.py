"""Declared schemas of the raw marketplace tables and a reader that applies them.

Reading with a declared schema keeps every job independent of what else a
file carries: extra columns are ignored, and nested fields that a job does not
touch are pruned at the scan.  All timestamps are zoneless (UTC unless a
column says otherwise); money is decimal(18,2).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MONEY = "DECIMAL(18,2)"
SOURCE_CONF = "spark.stallwise.source"

SCHEMAS: dict[str, str] = {
    "cities": "city_id BIGINT, city STRING, timezone STRING, currency_type STRING, country STRING",
    "fx_quotes": (
        "quote_id BIGINT, feed STRING, exchange_date DATE, quoted_at TIMESTAMP_NTZ, "
        "usd_cad DOUBLE, eur_usd DOUBLE, cad DOUBLE, usd DOUBLE"
    ),
    "venues": (
        "destination_id BIGINT, title STRING, external_id BIGINT, latitude DOUBLE, "
        "longitude DOUBLE, city_id BIGINT"
    ),
    "spots": (
        "parking_spot_id BIGINT, city_id BIGINT, company_id BIGINT, company_name STRING, "
        "title STRING, status STRING, actual_spot_id BIGINT, owns_images BOOLEAN, "
        "experiment_rule_group_id BIGINT, created TIMESTAMP_NTZ, "
        "addresses ARRAY<STRUCT<address_id: BIGINT, latitude: DOUBLE, longitude: DOUBLE, "
        "street_address: STRING, city: STRING>>, "
        "hours ARRAY<STRUCT<start_dow: INT, end_dow: INT, start_time: STRING, end_time: STRING, "
        "deleted: BOOLEAN>>, "
        "monthly_rules ARRAY<STRUCT<rule_id: BIGINT, max_quantity: INT, recurrable: BOOLEAN, "
        "rule_status: STRING>>, "
        "rate_rules ARRAY<STRUCT<rule_id: BIGINT, group_id: BIGINT, group_status: STRING, "
        "starts: TIMESTAMP_NTZ, ends: TIMESTAMP_NTZ, rule_status: INT>>, "
        "event_rules ARRAY<STRUCT<event_id: BIGINT, destination_id: BIGINT, rule_status: STRING>>"
    ),
    "opportunities": (
        "opportunity_id STRING, spot_ref STRING, is_deleted BOOLEAN, latitude DOUBLE, "
        "longitude DOUBLE, neighborhood STRING, city_name STRING, market STRING, region STRING, "
        "is_airport BOOLEAN, stage STRING, "
        "tasks ARRAY<STRUCT<task_type: STRING, sub_type: STRING, status: STRING, "
        "created: TIMESTAMP_NTZ, is_deleted: BOOLEAN, is_archived: BOOLEAN>>"
    ),
    "renters": (
        "renter_id BIGINT, created TIMESTAMP_NTZ, profile_type STRING, home_city_id BIGINT, "
        f"credits ARRAY<STRUCT<credit_id: BIGINT, amount: {MONEY}, history_type: STRING, "
        "consumed_credit_history_id: BIGINT, created: TIMESTAMP_NTZ>>, "
        "referred_renter_ids ARRAY<BIGINT>"
    ),
    "rentals": (
        "rental_id BIGINT, parking_spot_id BIGINT, renter_id BIGINT, created TIMESTAMP_NTZ, "
        "starts TIMESTAMP_NTZ, ends TIMESTAMP_NTZ, "
        f"price {MONEY}, remit_amount {MONEY}, payment_processor_fee {MONEY}, "
        f"credit_used {MONEY}, discount_amount {MONEY}, facility_fee_amount {MONEY}, "
        "subscription_id BIGINT, rule_id BIGINT, rule_type_title STRING, event_id BIGINT, "
        "reservation_status STRING, payment_status STRING, partner_id BIGINT, search_id STRING, "
        "rental_source STRING, device_segment STRING, rental_segment STRING, "
        "cancellation_source STRING, cancellation_reason STRING, "
        "cancellation_reason_for_operator STRING, cancellation_reason_category STRING, "
        "refund_timestamp TIMESTAMP_NTZ, is_bulk_purchase BOOLEAN, exported_at TIMESTAMP_NTZ, "
        f"fee_items ARRAY<STRUCT<transaction_id: BIGINT, item_type: STRING, base_amount: {MONEY}, "
        f"remit_amount: {MONEY}>>, "
        "breakdown_types ARRAY<STRING>, "
        "charges ARRAY<STRUCT<card_id: BIGINT, card_type: STRING, commuter_admin_id: BIGINT, "
        "card_deleted: BOOLEAN>>, "
        "reviews ARRAY<STRUCT<star_rating: INT, created: TIMESTAMP_NTZ>>, "
        "recurrences ARRAY<STRUCT<recurrence_id: BIGINT, starts: TIMESTAMP_NTZ, ends: TIMESTAMP_NTZ, "
        "created: TIMESTAMP_NTZ, last_updated: TIMESTAMP_NTZ, "
        f"price: {MONEY}, remit_amount: {MONEY}, payment_processor_fee: {MONEY}, "
        "recurrence_status: STRING, payment_status: STRING, taxes_visible_to_operator: BOOLEAN, "
        "cancellation: STRUCT<created: TIMESTAMP_NTZ, reason: STRING, reason_for_operator: STRING, "
        "reason_category: STRING>>>, "
        "support_cases ARRAY<STRUCT<case_id: STRING, tag_id: STRING, tag_name: STRING, "
        "tag_flagged: BOOLEAN, tag_type: STRING, tag_category: STRING, created: TIMESTAMP_NTZ, "
        "legacy_created: TIMESTAMP_NTZ>>"
    ),
    "remit_lines": (
        "line_id BIGINT, facility_id BIGINT, reservation_id BIGINT, effective_date DATE, "
        f"action_type STRING, remit {MONEY}, manual_adjustment_remit {MONEY}, refund_remit {MONEY}, "
        "is_deleted BOOLEAN, synced_at TIMESTAMP_NTZ"
    ),
    "inventory_slots": (
        "slot_id BIGINT, spot_id BIGINT, starts TIMESTAMP_NTZ, ends TIMESTAMP_NTZ, "
        "transient_total INT, transient_available INT, is_unavailable BOOLEAN, "
        f"unavailable_reason STRING, is_cnp BOOLEAN, price {MONEY}"
    ),
    "venue_events": (
        "event_id BIGINT, source STRING, destination_id BIGINT, partner_venue_ref BIGINT, "
        "external_id BIGINT, title STRING, seo_url STRING, starts TIMESTAMP_NTZ, "
        "starts_local TIMESTAMP_NTZ, ends TIMESTAMP_NTZ, deleted BOOLEAN, "
        "forecasts ARRAY<STRUCT<prediction_date: DATE, expected_attendance: BIGINT, "
        "impact_score: DOUBLE, model_name: STRING>>"
    ),
    "searches": (
        "search_uuid STRING, facility_id BIGINT, source STRING, search_type STRING, "
        "price_cents BIGINT, rule_group_id STRING, requested_starts TIMESTAMP_NTZ, "
        "requested_ends TIMESTAMP_NTZ, occurred_utc TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ"
    ),
    "spot_revisions": (
        "revision_id BIGINT, object_id BIGINT, content_type_id INT, created TIMESTAMP_NTZ, "
        "serialized_data STRING"
    ),
    "tiered_event_rates": f"tier_id BIGINT, rate_key_id BIGINT, facility_id BIGINT, price {MONEY}, deleted BOOLEAN",
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)
#: Tables that the data-quality checks cover: all but the tiered prices, which are a list kept by hand.
CHECKED_TABLES = tuple(name for name in RAW_TABLES if name != "tiered_event_rates")


class Source(NamedTuple):
    """Where a raw table lives: a file or folder, and the Spark file source that reads it."""

    path: str
    format: str = "parquet"


def table_sources(spark: SparkSession, root: str) -> dict[str, Source]:
    """The source of every raw table: ``<root>/<table>.parquet``, unless the session names another.

    ``spark.stallwise.source.<table>.path`` and ``.format`` place one table in a store of its own, so a job can
    join, say, searches logged as JSON in one bucket with rentals in another.  With a format alone, the
    table is ``<root>/<table>.<format>``.
    """
    def source(name: str) -> Source:
        setting = lambda key, default: spark.conf.get(f"{SOURCE_CONF}.{name}.{key}", default)
        fmt = setting("format", "parquet")
        return Source(setting("path", f"{root.rstrip('/')}/{name}.{fmt}").rstrip("/"), fmt)

    return {name: source(name) for name in RAW_TABLES}


def read_table(spark: SparkSession, root: str, name: str, source: Source | None = None) -> DataFrame:
    """Read one raw table with its declared schema, from ``source`` or where the session places it; extra file columns are ignored."""
    source = source or table_sources(spark, root)[name]
    return spark.read.format(source.format).schema(SCHEMAS[name]).load(source.path)
