-- Rows that reach no ZIP summary, with the first reason why not.
-- uses: clean_inspections
SELECT
    row_seq,
    CASE
        WHEN camis IS NULL THEN 'no_camis'
        WHEN RAW_inspection_date IS NULL THEN 'no_date'
        WHEN inspection_date IS NULL THEN 'bad_date'
        WHEN count(zipcode) OVER (PARTITION BY camis, inspection_date) = 0 THEN 'no_zip'
    END AS reason,
    camis,
    RAW_inspection_date
FROM clean_inspections
QUALIFY reason IS NOT NULL
