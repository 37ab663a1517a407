"""Reference SQL (DuckDB) for sales history and pacing: every run date and day joined to its own rentals."""

from stallwise.plans.facilities_sql import LEDGER_FACTS_CTE
from stallwise.plans.proximity_sql import SPOT_NEIGHBORS_SQL

SALES_BACKFILL_SQL = f"""
WITH {LEDGER_FACTS_CTE.strip()},
dates AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(TIMESTAMP '2025-06-09', TIMESTAMP '2026-06-08', INTERVAL 7 DAY) AS t(d))
SELECT run_date, parking_spot_id,
  CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS total_gross_revenue,
  count(*) AS rental_count,
  count(*) FILTER (rental_sequence_number = 1) AS new_users,
  count(*) FILTER (facility_rental_sequence_number = 1) AS new_facility_users,
  count(DISTINCT renter_id) FILTER (facility_rental_sequence_number > 1) AS repeat_facility_users,
  CAST(coalesce(sum(price) FILTER (NOT coalesce(is_event_rate_rental, false)), 0) AS DECIMAL(18,2)) AS total_gross_revenue_no_event
FROM dates JOIN lf ON created_local < run_date AND created_local >= run_date - INTERVAL 28 DAY
WHERE is_good_rental AND transient_or_monthly = 'Transient'
GROUP BY ALL
"""

FACILITY_PACING_SQL = f"""
WITH {LEDGER_FACTS_CTE.strip()},
sales AS (
  SELECT l.parking_spot_id, CAST(timezone('America/Chicago', l.created AT TIME ZONE 'UTC') AS DATE) AS d, coalesce(l.price, 0) AS price
  FROM ledger l JOIN facts f ON f.rental_id = l.ledger_id WHERE f.is_good_rental
),
days AS (
  SELECT parking_spot_id, CAST(t.d AS DATE) AS day
  FROM spots, generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-10', INTERVAL 1 DAY) AS t(d) WHERE status = 'on_sales_allowed'
),
pace AS (
  SELECT days.parking_spot_id, day,
    CAST(coalesce(sum(price) FILTER (d = day), 0) AS DECIMAL(18,2)) AS day_revenue,
    CAST(coalesce(sum(price) FILTER (d BETWEEN DATE '2026-06-01' AND day), 0) AS DECIMAL(18,2)) AS mtd_revenue,
    CAST(coalesce(sum(price) FILTER (d BETWEEN DATE '2026-05-01' AND day - INTERVAL 1 MONTH), 0) AS DECIMAL(18,2)) AS last_month_mtd_revenue
  FROM days LEFT JOIN sales USING (parking_spot_id) GROUP BY ALL
),
pairs AS (SELECT DISTINCT origin_parking_spot_id AS o, comp_parking_spot_id AS c FROM ({SPOT_NEIGHBORS_SQL})),
around AS (
  SELECT o, day, avg(CAST(mtd_revenue AS DOUBLE)) AS neighbor_mtd_revenue
  FROM pairs JOIN pace ON pace.parking_spot_id = c WHERE o <> c GROUP BY ALL
)
SELECT pace.*, CASE WHEN last_month_mtd_revenue <> 0 THEN CAST(mtd_revenue AS DOUBLE) / CAST(last_month_mtd_revenue AS DOUBLE) END AS pace,
       neighbor_mtd_revenue
FROM pace LEFT JOIN around ON o = pace.parking_spot_id AND around.day = pace.day
"""
