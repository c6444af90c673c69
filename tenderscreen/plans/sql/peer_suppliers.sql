WITH
-- include shared/all_meetings
, firms AS (
  SELECT inn, (SELECT count(*) FROM participations WHERE participant_inn = inn) AS entries,
         first(trim(value, ' ') ORDER BY observed_on DESC NULLS LAST, trim(value, ' ')) AS activity
  FROM firm_records WHERE attribute_type = 'activity' AND trim(value, ' ') <> '' GROUP BY inn
)
SELECT a.inn AS participant_inn, rival AS peer_inn, a.activity, times AS shared_procurements,
       times / (a.entries + b.entries - times) AS overlap,
       row_number() OVER (PARTITION BY a.inn ORDER BY times DESC, rival) AS peer_rank
FROM rivals JOIN firms a USING (inn) JOIN firms b ON b.inn = rival AND b.activity = a.activity
QUALIFY peer_rank <= 5
