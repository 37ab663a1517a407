"""Reference SQL (DuckDB) for lost demand: every search checked against its facility's slots."""

UNMET_DEMAND_SQL = """
WITH s AS (
  SELECT DISTINCT ON (search_uuid) * FROM searches ORDER BY search_uuid, processed_at
),
kept AS (
  SELECT *, EXISTS (
    SELECT 1 FROM inventory_slots i
    WHERE i.spot_id = s.facility_id AND i.is_unavailable AND i.unavailable_reason = 'sold out' AND i.is_cnp IS DISTINCT FROM true
      AND i.starts < s.requested_ends AND i.ends > s.requested_starts) AS blocked
  FROM s
  WHERE search_type = 'TRANSIENT' AND requested_starts >= TIMESTAMP '2026-05-11' AND requested_starts < TIMESTAMP '2026-06-08'
    AND requested_ends > requested_starts AND facility_id IN (SELECT spot_id FROM inventory_slots)
)
SELECT facility_id, CAST(requested_starts AS DATE) AS search_date, count(*) AS search_count,
       count(*) FILTER (blocked) AS blocked_count,
       CAST(coalesce(sum(price_cents) FILTER (blocked), 0) / 100.0 AS DECIMAL(18,2)) AS blocked_value
FROM kept GROUP BY ALL
"""
