-- The scored history with each inspection's borough and cuisine.
-- uses: clean_inspections, scored_history
SELECT *
FROM scored_history JOIN (
    SELECT
        camis,
        inspection_date,
        any_value(boro ORDER BY row_seq) AS boro,
        any_value(cuisine_description ORDER BY row_seq) AS cuisine_description
    FROM clean_inspections
    GROUP BY camis, inspection_date
) USING (camis, inspection_date)
