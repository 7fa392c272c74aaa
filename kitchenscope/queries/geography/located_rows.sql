-- The cleaned rows with their coordinates as numbers.
-- uses: clean_inspections
SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND isfinite(try_cast(latitude AS DOUBLE)) THEN try_cast(latitude AS DOUBLE)
        END AS latitude,
        CASE
            WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND isfinite(try_cast(longitude AS DOUBLE)) THEN try_cast(longitude AS DOUBLE)
        END AS longitude
    )
FROM clean_inspections
