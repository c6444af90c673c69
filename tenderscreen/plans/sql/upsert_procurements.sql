WITH
-- include shared/merged_procurements
FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at, platform, opened_at, lots)
FROM procurements ANTI JOIN loaded USING (procurement_id)
