-- Every pair of firms in every procurement.
meetings AS (
  SELECT procurement_id, a.participant_inn AS inn_a, b.participant_inn AS inn_b,
         coalesce(a.rank = 1, false) AS won_a, coalesce(b.rank = 1, false) AS won_b,
         a.final_price = b.final_price AS same_price
  FROM participations a JOIN participations b USING (procurement_id)
  WHERE a.participant_inn < b.participant_inn
),
met AS (SELECT inn_a, inn_b, count(*) AS times FROM meetings GROUP BY ALL),
rivals (inn, rival, times) AS (FROM met UNION ALL SELECT inn_b, inn_a, times FROM met)
