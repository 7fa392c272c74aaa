-- Every boundary with its ZIP's latest summary row and one of six equally wide classes.
-- uses: latest_per_zip
SELECT
    * EXCLUDE (low, high),
    CASE
        WHEN mean_hygiene_index IS NULL THEN NULL
        WHEN low = high THEN 1
        ELSE least(6, 1 + floor(6 * (mean_hygiene_index - low) / (high - low)))
    END::INTEGER AS color_class
FROM (
    SELECT * EXCLUDE (months_behind), min(mean_hygiene_index) OVER () AS low, max(mean_hygiene_index) OVER () AS high
    FROM (SELECT boundary_id, lpad(left(zipcode, 5), 5, '0') AS zipcode FROM zip_areas)
    LEFT JOIN latest_per_zip USING (zipcode)
)
