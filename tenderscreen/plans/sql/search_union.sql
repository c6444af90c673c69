WITH numbered AS (
  SELECT row_id, entity, source_query,
         nullif(trim(if(entity = 'contracts', contract_id, procurement_id), ' '), '')
           AS registry_number
  FROM staged_rows WHERE entity IN ('procurements', 'contracts')
),
numbers AS (
  SELECT entity, registry_number, min(row_id) AS kept_row_id, count(*) AS copies,
         count(DISTINCT source_query) AS searches, first(source_query ORDER BY row_id) AS kept_query
  FROM numbered GROUP BY ALL
)
SELECT row_id, entity, registry_number,
       CASE WHEN registry_number IS NULL THEN 'no_number' WHEN row_id = kept_row_id THEN 'kept'
            WHEN source_query IS NOT DISTINCT FROM kept_query THEN 'same_search'
            ELSE 'other_search' END AS outcome,
       kept_row_id, copies, searches
FROM numbered LEFT JOIN numbers USING (entity, registry_number)
