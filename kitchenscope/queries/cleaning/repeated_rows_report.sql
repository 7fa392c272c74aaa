-- Sets of raw rows that differ in nothing but row_seq.
SELECT first_row_seq, last_row_seq, copies, camis, inspection_date, violation_code
FROM (
    SELECT * EXCLUDE (row_seq), min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(*) AS copies
    FROM inspection_rows
    GROUP BY ALL
)
WHERE copies > 1
