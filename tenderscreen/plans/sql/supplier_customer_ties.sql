WITH
-- include shared/firm_details
, held AS (
  SELECT contract_id, attribute_type, value, inn, count(DISTINCT source) AS sources
  FROM (SELECT contract_id, contract_date, unnest([supplier_inn, customer_inn]) AS inn
        FROM contracts WHERE supplier_inn <> customer_inn)
  JOIN tying USING (inn)
  WHERE coalesce(valid_from, '-infinity') <= contract_date
    AND contract_date < coalesce(valid_to, 'infinity')
  GROUP BY ALL
)
SELECT contract_id, attribute_type, value, supplier_inn, customer_inn, contract_price,
       s.sources AS supplier_sources, c.sources AS customer_sources,
       least(s.sources, c.sources) > 1 AS corroborated
FROM held s JOIN held c USING (contract_id, attribute_type, value)
JOIN contracts USING (contract_id) WHERE s.inn = supplier_inn AND c.inn = customer_inn
