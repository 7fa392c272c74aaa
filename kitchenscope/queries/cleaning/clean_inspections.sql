-- Typed and normalised rows, with the raw text of four columns and the critical flag.
-- uses: csv_round_trip
SELECT
    * REPLACE (
        lpad(left(zipcode, 5), 5, '0') AS zipcode,
        CASE
            WHEN regexp_full_match(inspection_date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
                THEN try_cast(inspection_date AS TIMESTAMP)
            WHEN regexp_full_match(inspection_date, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(inspection_date, '%m/%d/%Y')
        END AS inspection_date,
        CASE
            WHEN regexp_full_match(score, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND isfinite(try_cast(score AS DOUBLE)) THEN try_cast(score AS DOUBLE)
        END AS score,
        regexp_replace(
            regexp_replace(upper(grade), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^N/A$', 'NOT APPLICABLE'
        ) AS grade
    ),
    cells.violation_description AS RAW_violation_description,
    cells.grade AS RAW_grade,
    cells.score AS RAW_score,
    cells.inspection_date AS RAW_inspection_date,
    coalesce(regexp_matches(
        lower(violation_description),
        'rodent|roaches|sewage|no hot|improper holding|critical|major|risk|imminent|closure'
    ), false) AS is_critical_description
FROM csv_round_trip AS cells
