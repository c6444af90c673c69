WITH parties AS (
  SELECT unnest(['supplier', 'customer']) AS party_role, contract_id,
         unnest([supplier_inn, c.customer_inn]) AS party_inn, contract_date, contract_price
  FROM contracts c JOIN procurements USING (procurement_id) WHERE law = '44-ФЗ'
)
SELECT party_role, contract_id, party_inn,
       row_number() OVER (party ORDER BY contract_date DESC NULLS LAST, contract_id) AS row_no,
       (row_no + 99) // 100 AS page_no, count(*) OVER party AS total_rows, contract_date,
       contract_price
FROM parties WHERE party_inn IS NOT NULL
WINDOW party AS (PARTITION BY party_role, party_inn)
