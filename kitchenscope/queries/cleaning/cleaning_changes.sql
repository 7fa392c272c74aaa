-- Spellings of grades and ZIPs that cleaning changes.
-- uses: clean_inspections
SELECT *, count(*) AS row_count
FROM (
    SELECT
        unnest(['grade', 'zipcode']) AS field,
        unnest([raw.grade, raw.zipcode]) AS raw_value,
        unnest([cleaned.grade, cleaned.zipcode]) AS cleaned_value
    FROM inspection_rows AS raw JOIN clean_inspections AS cleaned USING (row_seq)
)
WHERE raw_value IS DISTINCT FROM cleaned_value
GROUP BY ALL
