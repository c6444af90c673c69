WITH
-- include shared/merged_procurements
, versions AS (
  SELECT *, true AS is_new FROM loaded
  UNION ALL BY NAME
  SELECT *, false AS is_new FROM procurements
),
fields AS (
  FROM (SELECT * REPLACE (nmck::VARCHAR AS nmck,
                          strftime(published_at, '%Y-%m-%d %H:%M:%S.%f') AS published_at)
        FROM versions)
  UNPIVOT INCLUDE NULLS (exact FOR field_name IN (ikz, law, procurement_method, customer_inn,
    customer_name, subject, okpd2, published_at, nmck, region))
),
shown AS (SELECT *, if(field_name = 'published_at', left(exact, 19), exact) AS text FROM fields)
SELECT procurement_id, field_name, o.text AS old_value, n.text AS new_value,
       CASE WHEN o.text IS NULL THEN 'filled' WHEN n.text IS NULL THEN 'erased' ELSE 'changed' END
         AS change_kind,
       o.source_batch_id AS old_batch_id, n.source_batch_id AS new_batch_id
FROM shown o JOIN shown n USING (procurement_id, field_name)
WHERE n.is_new AND NOT o.is_new AND o.exact IS DISTINCT FROM n.exact
