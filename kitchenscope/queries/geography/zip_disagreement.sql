-- Rows and establishments per pair of stated and mapped ZIP.
-- uses: clean_inspections, clean_with_boundaries
SELECT
    stated_zip,
    boundary_zip,
    CASE
        WHEN boundary_zip IS NULL THEN 'unplaced'
        WHEN stated_zip IS NULL THEN 'filled'
        WHEN stated_zip = boundary_zip THEN 'same'
        ELSE 'moved'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT camis) AS establishments
FROM (
    SELECT stated.camis, stated.zipcode AS stated_zip, lpad(left(zip_areas.zipcode, 5), 5, '0') AS boundary_zip
    FROM clean_with_boundaries
    JOIN clean_inspections AS stated USING (row_seq)
    LEFT JOIN zip_areas USING (boundary_id)
)
GROUP BY stated_zip, boundary_zip
