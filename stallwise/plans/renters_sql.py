"""Reference SQL (DuckDB) for the renter features, written with plain windows per renter."""

from stallwise.plans.ledger_sql import CURRENT_CTE, FACTS_CTE, FEES_CTE, FX_CTE, LEDGER_CTE

BASE = f"{CURRENT_CTE.strip()}, {FX_CTE.strip()}, {FEES_CTE.strip()}, {LEDGER_CTE.strip()}, {FACTS_CTE.strip()}"

RENTER_LTV_SQL = f"""
WITH {BASE},
live AS (SELECT * FROM ledger WHERE reservation_status IN ('valid', 'recurrence')),
fp AS (SELECT renter_id, min(created) AS first_purchase FROM live GROUP BY renter_id),
d AS (SELECT l.*, CAST(l.created AS DATE) - CAST(fp.first_purchase AS DATE) AS dd FROM live l JOIN fp USING (renter_id)),
agg AS (
  SELECT renter_id,
    count(CASE WHEN dd <= 7 THEN 1 END) AS first_7_day_rental_count,
    count(CASE WHEN dd <= 14 THEN 1 END) AS first_14_day_rental_count,
    count(CASE WHEN dd <= 30 THEN 1 END) AS first_30_day_rental_count,
    count(CASE WHEN dd <= 60 THEN 1 END) AS first_60_day_rental_count,
    count(CASE WHEN dd <= 90 THEN 1 END) AS first_90_day_rental_count,
    count(CASE WHEN dd <= 183 THEN 1 END) AS first_183_day_rental_count,
    count(CASE WHEN dd <= 365 THEN 1 END) AS first_365_day_rental_count,
    count(DISTINCT CASE WHEN dd <= 365 THEN parking_spot_id END) AS first_365_day_parking_spot_count,
    coalesce(sum(CASE WHEN dd <= 30 THEN price END), 0) AS first_30_day_gmv,
    coalesce(sum(CASE WHEN dd <= 60 THEN price END), 0) AS first_60_day_gmv,
    coalesce(sum(CASE WHEN dd <= 90 THEN price END), 0) AS first_90_day_gmv,
    coalesce(sum(CASE WHEN dd <= 365 THEN price END), 0) AS first_365_day_gmv
  FROM d GROUP BY renter_id
),
who AS (SELECT DISTINCT renter_id FROM ledger WHERE renter_id IN (SELECT renter_id FROM renters))
SELECT w.renter_id, fp.first_purchase,
  coalesce(first_7_day_rental_count, 0) AS first_7_day_rental_count,
  coalesce(first_14_day_rental_count, 0) AS first_14_day_rental_count,
  coalesce(first_30_day_rental_count, 0) AS first_30_day_rental_count,
  coalesce(first_60_day_rental_count, 0) AS first_60_day_rental_count,
  coalesce(first_90_day_rental_count, 0) AS first_90_day_rental_count,
  coalesce(first_183_day_rental_count, 0) AS first_183_day_rental_count,
  coalesce(first_365_day_rental_count, 0) AS first_365_day_rental_count,
  coalesce(first_365_day_parking_spot_count, 0) AS first_365_day_parking_spot_count,
  coalesce(first_30_day_gmv, 0) AS first_30_day_gmv, coalesce(first_60_day_gmv, 0) AS first_60_day_gmv,
  coalesce(first_90_day_gmv, 0) AS first_90_day_gmv, coalesce(first_365_day_gmv, 0) AS first_365_day_gmv
FROM who w LEFT JOIN fp USING (renter_id) LEFT JOIN agg USING (renter_id)
"""

RENTER_LATEST_RENTAL_SQL = f"""
WITH {CURRENT_CTE.strip()}, {FACTS_CTE.strip()},
l AS (SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY rental_sequence_number DESC) AS n
      FROM facts WHERE rental_sequence_number IS NOT NULL)
SELECT l.renter_id, l.rental_id AS latest_rental_id, l.rental_created AS latest_rental_created,
       CAST(DATE '2026-06-10' - CAST(l.rental_created AS DATE) AS INTEGER) AS latest_days_since,
       s.title AS latest_parking_spot, c.city AS latest_city, l.rental_segment AS latest_segment,
       l.device_segment AS latest_device_segment
FROM l JOIN spots s ON s.parking_spot_id = l.parking_spot_id LEFT JOIN cities c ON c.city_id = s.city_id
WHERE n = 1
"""

RENTER_NEXT_RENTAL_SQL = f"""
WITH {BASE},
n AS (SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY starts, ledger_id) AS k FROM ledger
      WHERE reservation_status IN ('valid', 'recurrence') AND (partner_id IS NULL OR partner_id <> 45)
        AND renter_id IS NOT NULL AND starts > TIMESTAMP '2026-06-10')
SELECT n.renter_id, n.ledger_id AS next_ledger_id, n.starts AS next_rental_starts, n.created AS next_rental_created,
       n.ends AS next_rental_ends, s.title AS next_parking_spot, c.city AS next_city,
       date_sub('hour', TIMESTAMP '2026-06-10', n.starts) AS hours_until_next_starts
FROM n LEFT JOIN spots s ON s.parking_spot_id = n.parking_spot_id LEFT JOIN cities c ON c.city_id = s.city_id
WHERE k = 1
"""

_LINKED = """
linked AS (
  SELECT TRY_CAST(trim(spot_ref) AS BIGINT) AS parking_spot_id, opportunity_id, neighborhood, market
  FROM opportunities
  WHERE is_deleted = false AND regexp_full_match(trim(spot_ref), '[0-9]+')
    AND CAST(TRY_CAST(trim(spot_ref) AS BIGINT) AS VARCHAR) = trim(spot_ref)
)"""

RENTER_CORE_NEIGHBORHOOD_SQL = f"""
WITH {CURRENT_CTE.strip()}, {FACTS_CTE.strip()}, {_LINKED.strip()},
sn AS (SELECT parking_spot_id, arg_min(neighborhood, opportunity_id) AS neighborhood FROM linked GROUP BY parking_spot_id),
c AS (SELECT f.renter_id, sn.neighborhood, count(*) AS n, min(f.rental_created) AS first
      FROM facts f JOIN sn USING (parking_spot_id)
      WHERE f.renter_id IS NOT NULL AND f.rental_sequence_number IS NOT NULL AND sn.neighborhood IS NOT NULL
      GROUP BY 1, 2)
SELECT renter_id, neighborhood AS core_neighborhood, n AS core_neighborhood_count FROM (
  SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY n DESC, first, neighborhood) AS k FROM c
) WHERE k = 1
"""

RENTER_CORE_PAYMENT_SQL = f"""
WITH {CURRENT_CTE.strip()},
t AS (SELECT DISTINCT rental_id, renter_id, created, x.card_type AS card_type
      FROM (SELECT *, unnest(charges) AS x FROM cur
            WHERE reservation_status = 'valid' AND (partner_id IS NULL OR partner_id <> 45))
      WHERE x.card_type IS NOT NULL),
c AS (SELECT renter_id, card_type, count(*) AS n, min(created) AS first FROM t GROUP BY 1, 2)
SELECT renter_id, card_type AS core_card_type, n AS core_card_type_count FROM (
  SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY n DESC, first, card_type) AS k FROM c
) WHERE k = 1
"""

RENTER_CORE_SEGMENT_SQL = f"""
WITH {CURRENT_CTE.strip()}, {FACTS_CTE.strip()},
c AS (SELECT renter_id, rental_segment, count(*) AS n, min(rental_created) AS first FROM facts
      WHERE is_good_rental AND (partner_id IS NULL OR partner_id <> 45) AND renter_id IS NOT NULL GROUP BY 1, 2)
SELECT renter_id, rental_segment AS core_segment, n AS core_segment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY n DESC, first, rental_segment NULLS FIRST) AS k FROM c
) WHERE k = 1
"""

RENTER_CREDIT_BALANCE_SQL = """
WITH c AS (SELECT renter_id, unnest(credits) AS x FROM renters),
a AS (
  SELECT renter_id,
    sum(CASE WHEN x.amount > 0 AND x.history_type IN ('purchase-as-credit', 'purchase-small-balance',
        'refund-as-credit', 'refund', 'referral-friend-purchased', 'referral-initial', 'manual', 'promocode',
        'employee-benefit', 'referral-initial-pending') THEN x.amount END) AS total_credit,
    -sum(CASE WHEN x.consumed_credit_history_id IS NOT NULL THEN coalesce(x.amount, 0) END) AS consumed
  FROM c GROUP BY renter_id
)
SELECT renter_id, CAST(total_credit AS DECIMAL(18,2)) AS total_credit,
       CAST(coalesce(consumed, 0) AS DECIMAL(18,2)) AS consumed_credit,
       CAST(total_credit - coalesce(consumed, 0) AS DECIMAL(18,2)) AS current_credit_balance
FROM a WHERE total_credit IS NOT NULL
"""

RENTER_PRETAX_SQL = f"""
WITH {CURRENT_CTE.strip()}
SELECT renter_id, min(created) AS first_pretax_rental, count(*) AS pretax_rental_count FROM cur
WHERE reservation_status = 'valid' AND (partner_id IS NULL OR partner_id <> 45)
  AND len(list_filter(charges, lambda x: x.commuter_admin_id IS NOT NULL)) > 0
GROUP BY renter_id
"""

RENTER_REFERRALS_SQL = """
SELECT renter_id, count(DISTINCT r) AS referral_count
FROM (SELECT renter_id, unnest(referred_renter_ids) AS r FROM renters) WHERE r IS NOT NULL GROUP BY renter_id
"""

RENTER_BULK_BOOKINGS_SQL = f"""
WITH {CURRENT_CTE.strip()}, {FACTS_CTE.strip()}
SELECT renter_id, true AS has_bulk_purchase, max(rental_created) AS latest_bulk_purchase FROM facts
WHERE is_bulk_purchase AND rental_sequence_number IS NOT NULL GROUP BY renter_id
"""

RENTER_CARD_COUNT_SQL = f"""
WITH {CURRENT_CTE.strip()}, {FACTS_CTE.strip()}
SELECT f.renter_id, count(DISTINCT x.card_id) AS card_count
FROM facts f JOIN (SELECT rental_id, unnest(charges) AS x FROM cur) c USING (rental_id)
WHERE f.rental_sequence_number IS NOT NULL AND x.card_deleted = false AND x.card_id IS NOT NULL
GROUP BY f.renter_id
"""

RENTER_LAST_ENDED_SQL = f"""
WITH {BASE},
l AS (SELECT *, row_number() OVER (PARTITION BY renter_id ORDER BY ends DESC, ledger_id DESC) AS k FROM ledger
      WHERE reservation_status IN ('valid', 'recurrence') AND renter_id IS NOT NULL AND ends < TIMESTAMP '2026-06-10'),
cards AS (SELECT rental_id, x.card_id AS card_id, x.card_type AS card_type,
                 row_number() OVER (PARTITION BY rental_id ORDER BY x.card_id DESC) AS k
          FROM (SELECT rental_id, unnest(charges) AS x FROM cur) WHERE x.card_id IS NOT NULL)
SELECT l.renter_id, l.ledger_id AS last_ledger_id, l.starts AS last_starts, l.ends AS last_ends,
       s.title AS last_parking_spot, c.city AS last_city, l.price AS last_price, cards.card_id AS last_card_id,
       cards.card_type AS last_card_type
FROM l LEFT JOIN cards ON cards.rental_id = l.original_rental_id AND cards.k = 1
LEFT JOIN spots s ON s.parking_spot_id = l.parking_spot_id LEFT JOIN cities c ON c.city_id = s.city_id
WHERE l.k = 1
"""


def _renter_facts() -> str:
    parts = [
        ("latest", RENTER_LATEST_RENTAL_SQL), ("nxt", RENTER_NEXT_RENTAL_SQL),
        ("hood", RENTER_CORE_NEIGHBORHOOD_SQL), ("last_ended", RENTER_LAST_ENDED_SQL),
        ("payment", RENTER_CORE_PAYMENT_SQL), ("segment", RENTER_CORE_SEGMENT_SQL),
        ("credit", RENTER_CREDIT_BALANCE_SQL), ("pretax", RENTER_PRETAX_SQL), ("referrals", RENTER_REFERRALS_SQL),
        ("bulk", RENTER_BULK_BOOKINGS_SQL), ("cards", RENTER_CARD_COUNT_SQL),
    ]
    ctes = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in parts)
    joins = "\n".join(f"LEFT JOIN {name} USING (renter_id)" for name, _ in parts)
    return f"""
WITH {ctes}
SELECT * REPLACE (coalesce(has_bulk_purchase, false) AS has_bulk_purchase, coalesce(card_count, 0) AS card_count)
FROM (SELECT renter_id, created AS renter_created, profile_type FROM renters) r
{joins}
"""


RENTER_FACTS_SQL = _renter_facts()
