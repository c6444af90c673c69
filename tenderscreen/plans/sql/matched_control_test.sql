-- Every case is measured against every procurement of its market.
WITH awards AS (
  SELECT procurement_id AS id, region, okpd2, epoch_us(published_at) AS published,
         (nmck * 100)::HUGEINT AS cents, count(*) AS bidders,
         cents - (min(final_price) FILTER (rank = 1) * 100)::HUGEINT AS saved
  FROM procurements JOIN participations USING (procurement_id)
  WHERE nmck > 0 AND COLUMNS(['region', 'okpd2', 'published_at']) IS NOT NULL
  GROUP BY procurement_id, region, okpd2, published_at, nmck
),
pool AS (
  SELECT *, sign(saved) * ((abs(saved) * 20000 + cents) // (2 * cents)) / 100 AS reduction
  FROM awards WHERE saved IS NOT NULL
),
entered AS (SELECT participant_inn, pool.* FROM participations JOIN pool ON id = procurement_id),
matches AS (
  SELECT participant_inn, a.id, a.reduction, b.id AS match, b.reduction AS match_reduction
  FROM entered a JOIN pool b USING (region, okpd2)
  WHERE NOT EXISTS (FROM entered e WHERE e.participant_inn = a.participant_inn AND e.id = b.id)
  QUALIFY row_number() OVER (
    PARTITION BY participant_inn, a.id
    ORDER BY log2(greatest(a.cents, b.cents) / least(a.cents, b.cents))
      + abs(a.published - b.published) / 31536e9 + abs(a.bidders - b.bidders), b.id
  ) <= 3
),
samples AS (
  SELECT participant_inn, id, reduction, true AS is_case FROM matches
  UNION
  SELECT participant_inn, match, match_reduction, false FROM matches
),
gaps AS (
  SELECT *, abs(
    sum(is_case::INT) OVER so_far / sum(is_case::INT) OVER firm
    - sum(1 - is_case::INT) OVER so_far / sum(1 - is_case::INT) OVER firm
  ) AS gap
  FROM samples
  WINDOW firm AS (PARTITION BY participant_inn),
         so_far AS (PARTITION BY participant_inn ORDER BY reduction)
),
firms AS (
  SELECT participant_inn, count(*) FILTER (is_case) AS cases,
         count(*) FILTER (NOT is_case) AS controls,
         median(reduction) FILTER (is_case) AS case_median,
         median(reduction) FILTER (NOT is_case) AS control_median, max(gap) AS ks_statistic
  FROM (SELECT DISTINCT participant_inn FROM entered) LEFT JOIN gaps USING (participant_inn)
  GROUP BY ALL
),
tests AS (
  SELECT *, CASE
    WHEN least(cases, controls) < 5 THEN NULL
    WHEN ks_statistic = 0 THEN 1
    ELSE greatest(1e-9, 2 * list_sum([
      pow(-1, k - 1) * exp(-2 * pow(k * ks_statistic, 2) * cases * controls / (cases + controls))
      FOR k IN range(1, 1000)
    ]))
  END AS p_value
  FROM firms
)
SELECT * EXCLUDE (scaled),
       min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM (
  SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS scaled
  FROM tests
)
