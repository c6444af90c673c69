WITH
-- include shared/registry_records
,
-- include shared/card_hits
SELECT number AS contract_registry_number, eis_url,
       CASE WHEN eis_url = '' THEN 'no_url' WHEN termination IS NOT NULL THEN 'scanned'
            WHEN regexp_matches(eis_url, '^(?i:https?)://(www\.)?portal\.example($|[/?#])')
              THEN 'missing'
            ELSE 'not_allowed' END AS page_status,
       list_sort(coalesce(COLUMNS(['termination', 'unilateral_refusal', 'nonperformance']), []))
FROM records LEFT JOIN hits USING (eis_url) WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY number ORDER BY file_id, place) = 1
