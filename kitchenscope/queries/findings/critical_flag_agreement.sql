-- The keyword flag crossed with the official label, per code.
-- uses: clean_inspections
SELECT
    violation_code,
    count(*) FILTER (critical_flag = 'Critical' AND is_critical_description) AS both_critical,
    count(*) FILTER (critical_flag = 'Critical' AND NOT is_critical_description) AS official_only,
    count(*) FILTER (critical_flag = 'Not Critical' AND is_critical_description) AS keyword_only,
    count(*) FILTER (critical_flag = 'Not Critical' AND NOT is_critical_description) AS neither,
    count(*) - both_critical - official_only - keyword_only - neither AS unlabelled,
    (both_critical + neither) / nullif(count(*) - unlabelled, 0) AS agreement
FROM clean_inspections
GROUP BY violation_code
