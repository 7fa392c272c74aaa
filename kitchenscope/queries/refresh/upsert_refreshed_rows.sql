-- The restated rows, and the feed's rows of all other inspections.
-- uses: clean_inspections, restated_rows
SELECT
    source, row_seq, pulled_at, camis, inspection_date, zipcode, violation_code,
    violation_description, is_critical_description, score, grade, action
FROM (
    SELECT 'refresh' AS source, * FROM restated_rows
    UNION ALL BY NAME
    SELECT 'base' AS source, *
    FROM clean_inspections ANTI JOIN restated_rows USING (camis, inspection_date)
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
)
