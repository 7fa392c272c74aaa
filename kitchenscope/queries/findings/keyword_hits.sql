-- What each critical keyword matches.
-- uses: clean_inspections
WITH keywords AS (
    SELECT unnest([
        'rodent', 'roaches', 'sewage', 'no hot water', 'no hot', 'improper holding',
        'critical', 'major', 'risk', 'imminent', 'closure'
    ]) AS keyword
), hits AS (
    SELECT keyword, row_seq, camis, critical_flag, count(*) OVER (PARTITION BY row_seq) AS matched
    FROM keywords JOIN clean_inspections ON contains(lower(violation_description), keyword)
)
SELECT
    keyword,
    count(row_seq) AS matching_rows,
    count(*) FILTER (matched = 1) AS sole_rows,
    count(*) FILTER (critical_flag = 'Critical') AS official_rows,
    count(DISTINCT camis) AS establishments
FROM keywords LEFT JOIN hits USING (keyword)
GROUP BY keyword
