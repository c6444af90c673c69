WITH prices (price_kind, scope_id, price) AS (
  SELECT 'start', customer_inn, nmck FROM procurements WHERE customer_inn IS NOT NULL
  UNION ALL
  SELECT 'final', procurement_id, final_price FROM participations
),
steps AS (
  SELECT *, price > 1.005 * lag(price::DECIMAL(30, 2))
                              OVER (PARTITION BY price_kind, scope_id ORDER BY price) AS is_jump
  FROM prices WHERE price > 0
),
numbered AS (
  SELECT *, count(*) FILTER (is_jump) OVER (PARTITION BY price_kind, scope_id ORDER BY price)
              AS jumps
  FROM steps
)
SELECT price_kind, scope_id, min(price) AS low_price, max(price) AS high_price,
       count(*) AS member_count, count(DISTINCT price) AS distinct_prices
FROM numbered GROUP BY price_kind, scope_id, jumps HAVING count(*) > 1
