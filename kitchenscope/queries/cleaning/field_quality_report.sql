-- Missing, invalid and valid cells per field.
-- uses: csv_round_trip, located_rows
SELECT
    field,
    count(*) AS total_rows,
    count(*) FILTER (cell IS NULL) AS missing_rows,
    count(*) FILTER (cell IS NOT NULL AND NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid) AS valid_rows
FROM (
    SELECT
        unnest(['camis', 'inspection_date', 'score', 'grade', 'zipcode', 'latitude', 'longitude']) AS field,
        unnest([r.camis, r.inspection_date, r.score, r.grade, r.zipcode, r.latitude, r.longitude]) AS cell,
        unnest([
            regexp_full_match(c.camis, '\d+'),
            c.inspection_date IS NOT NULL,
            c.score IS NOT NULL,
            c.grade <> '',
            regexp_full_match(c.zipcode, '\d{5}'),
            c.latitude IS NOT NULL,
            c.longitude IS NOT NULL
        ]) AS is_valid
    FROM csv_round_trip AS r JOIN located_rows AS c USING (row_seq)
)
GROUP BY field
