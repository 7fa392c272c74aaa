-- The five most frequent codes in each ZIP.
-- uses: clean_inspections
SELECT
    zipcode,
    row_number() OVER (PARTITION BY zipcode ORDER BY count(*) DESC, violation_code) AS position,
    violation_code,
    count(*) AS violations,
    count(*) FILTER (is_critical_description) AS critical_violations,
    count(*) / sum(count(*)) OVER (PARTITION BY zipcode) AS share
FROM clean_inspections
WHERE zipcode IS NOT NULL AND violation_code IS NOT NULL
GROUP BY zipcode, violation_code
QUALIFY position <= 5
