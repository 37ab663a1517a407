"""Reference SQL (DuckDB) for operator accounts, summed over the facility reports' own SQL."""

from stallwise.plans.pacing_sql import FACILITY_PACING_SQL
from stallwise.plans.reports_sql import FACILITY_MTD_SQL

ACCOUNT_SUMMARY_SQL = f"""
WITH p AS (FROM ({FACILITY_PACING_SQL}) WHERE day = DATE '2026-06-10'), m AS (FROM ({FACILITY_MTD_SQL}) WHERE effective_month = '2026-06'),
sums AS (
  SELECT s.company_id, (array_agg(company_name ORDER BY parking_spot_id))[1] AS company_name, count(*) AS facilities,
    count(*) FILTER (status = 'on_sales_allowed') AS on_sale_facilities,
    coalesce(sum((SELECT sum(mtd_revenue) FROM p WHERE p.parking_spot_id = s.parking_spot_id)), 0) AS mtd_revenue,
    coalesce(sum((SELECT sum(last_month_mtd_revenue) FROM p WHERE p.parking_spot_id = s.parking_spot_id)), 0) AS last_month_mtd_revenue,
    coalesce(sum((SELECT sum(net_remit) FROM m WHERE m.facility_id = s.parking_spot_id)), 0) AS net_remit
  FROM spots s GROUP BY s.company_id
)
SELECT *, CASE WHEN last_month_mtd_revenue <> 0 THEN CAST(mtd_revenue AS DOUBLE) / CAST(last_month_mtd_revenue AS DOUBLE) END AS pace FROM sums
"""
