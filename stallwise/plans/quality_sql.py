"""Reference SQL (DuckDB) for the data-quality checks."""

ORPHAN_REFERENCES_SQL = """
SELECT 'rentals.parking_spot_id' AS check_name, parking_spot_id AS ref_value, count(*) AS orphan_rows FROM rentals
WHERE parking_spot_id IS NOT NULL AND parking_spot_id NOT IN (SELECT parking_spot_id FROM spots) GROUP BY 2
UNION ALL
SELECT 'remit_lines.facility_id', facility_id, count(*) FROM remit_lines
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT parking_spot_id FROM spots) GROUP BY 2
UNION ALL
SELECT 'inventory_slots.spot_id', spot_id, count(*) FROM inventory_slots
WHERE spot_id IS NOT NULL AND spot_id NOT IN (SELECT parking_spot_id FROM spots) GROUP BY 2
UNION ALL
SELECT 'searches.facility_id', facility_id, count(*) FROM searches
WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT parking_spot_id FROM spots) GROUP BY 2
UNION ALL
SELECT 'rentals.renter_id', renter_id, count(*) FROM rentals
WHERE renter_id IS NOT NULL AND renter_id NOT IN (SELECT renter_id FROM renters) GROUP BY 2
UNION ALL
SELECT 'spots.city_id', city_id, count(*) FROM spots
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities) GROUP BY 2
UNION ALL
SELECT 'venue_events.destination_id', destination_id, count(*) FROM venue_events
WHERE source = 'catalog' AND destination_id IS NOT NULL AND destination_id NOT IN (SELECT destination_id FROM venues)
GROUP BY 2
"""


def _null_counts() -> str:
    from stallwise.sources.tables import CHECKED_TABLES, SCHEMAS

    parts = []
    for table in CHECKED_TABLES:
        depth, name, cols = 0, "", []
        for ch in SCHEMAS[table] + ",":
            if ch in "<(":
                depth += 1
            elif ch in ">)":
                depth -= 1
            if ch == "," and depth == 0:
                cols.append(name.strip().split(" ")[0])
                name = ""
            else:
                name += ch
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS row_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNT_CHECK_SQL = _null_counts()


def _key_checks() -> str:
    from stallwise.sources.tables import CHECKED_TABLES, SCHEMAS

    parts = []
    for table in CHECKED_TABLES:
        key = SCHEMAS[table].split(" ")[0]
        parts.append(
            f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS occurrences, "
            f"count(DISTINCT t) = 1 AS identical_rows FROM {table} t WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


KEY_UNIQUENESS_CHECK_SQL = _key_checks()

SEARCH_DEMAND_STREAM_SQL = """
SELECT facility_id, CAST(occurred_utc AS DATE) AS search_date, count(DISTINCT search_uuid) AS search_count
FROM searches WHERE search_type = 'TRANSIENT' GROUP BY 1, 2
"""

REMIT_RECONCILIATION_SQL = """
WITH cur AS (SELECT DISTINCT ON (rental_id) * FROM rentals ORDER BY rental_id, exported_at DESC),
lines AS (SELECT DISTINCT ON (line_id) * FROM remit_lines WHERE is_deleted IS DISTINCT FROM true ORDER BY line_id),
ids AS (SELECT rental_id AS id FROM cur UNION SELECT reservation_id FROM lines),
sums AS (
  SELECT id, (SELECT count(*) FROM lines WHERE reservation_id = id) AS line_count,
    (SELECT coalesce(sum(coalesce(remit, 0) + coalesce(manual_adjustment_remit, 0) + coalesce(refund_remit, 0)), 0)
     FROM lines WHERE reservation_id = id) AS line_remit
  FROM ids
)
SELECT id AS reservation_id, parking_spot_id, booked AS booked_remit, line_count, line_remit, line_remit - booked AS difference,
  CASE WHEN rental_id IS NULL THEN 'unknown reservation' WHEN line_count = 0 THEN 'no lines'
       WHEN line_remit = booked THEN 'agrees' ELSE 'differs' END AS finding
FROM (SELECT *, CASE WHEN reservation_status = 'valid' THEN coalesce(remit_amount, 0) ELSE 0 END AS booked
      FROM sums LEFT JOIN cur ON rental_id = id)
"""
