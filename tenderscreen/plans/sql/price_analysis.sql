SELECT procurement_id, participant_inn, year(published_at AT TIME ZONE 'UTC') AS year,
       customer_name, region, nmck, final_price, nmck - final_price AS reduction_rub,
       100 * (reduction_rub / nullif(nmck, 0)) AS reduction_pct,
       100 * (final_price / nullif(nmck, 0)) AS final_to_initial_pct,
       coalesce(role ILIKE '%победитель%' AND role NOT ILIKE '%не победитель%', false) AS won,
       coalesce(lower(trim(role, ' ')) = 'победитель', false) AS won_exact
FROM participations JOIN procurements USING (procurement_id)
WHERE nmck IS NOT NULL AND final_price IS NOT NULL
