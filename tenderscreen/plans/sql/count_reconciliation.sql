WITH claims AS (
  SELECT inn, source, first(amount ORDER BY observed_on DESC NULLS LAST, amount DESC) AS claimed
  FROM firm_records
  WHERE attribute_type = 'contract_count' AND COLUMNS(['inn', 'source', 'amount']) IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT *, (SELECT count(*) FROM contracts WHERE supplier_inn = inn) AS stored_contracts,
         (SELECT count(*) FROM participations WHERE participant_inn = inn) AS stored_entries,
         (SELECT count(*) FROM participations WHERE participant_inn = inn AND rank = 1)
           AS stored_wins
  FROM claims
)
SELECT *, (claimed - stored_contracts)::DECIMAL(28, 2) AS difference,
       CASE sign(difference) WHEN 0 THEN 'match' WHEN 1 THEN 'missing_rows' ELSE 'extra_rows' END
         AS verdict
FROM compared
