-- Saved registry responses, and their records in order of arrival.
documents_read AS (
  SELECT file_id, path, string_split(path, '/') AS segments, try_cast(content AS JSON) AS body
  FROM raw_files WHERE starts_with(path, 'api/')
),
responses AS (
  SELECT *, CASE WHEN (body ->> '$.meta.status') = 'error' THEN NULL
                 WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]'
                 WHEN json_type(body, '$.data') = 'OBJECT' THEN body -> '$.data.Записи[*]'
            END AS items
  FROM documents_read
),
records AS (
  SELECT *, nullif(item ->> 'РегНомер', '') IS NULL AS is_flat,
         coalesce(nullif(item ->> 'РегНомер', ''), nullif(item ->> 'contract_registry_number', ''))
           AS number,
         coalesce(item ->> if(is_flat, 'eis_url', 'СтрЕИС'), '') AS eis_url
  FROM (SELECT file_id, segments, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM responses)
)
