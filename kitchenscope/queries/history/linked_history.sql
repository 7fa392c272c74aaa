-- Inspections in sequence within their group of linked ids.
-- uses: clean_inspections, link_establishment_ids
SELECT
    group_camis,
    inspection_date,
    count(violation_code) AS violation_count,
    count(*) FILTER (is_critical_description) AS critical_violations,
    any_value(score ORDER BY row_seq) AS score,
    any_value(grade ORDER BY row_seq) AS grade,
    any_value(action ORDER BY row_seq) AS action,
    any_value(zipcode ORDER BY row_seq) AS zipcode,
    any_value(camis ORDER BY row_seq) AS camis,
    row_number() OVER in_time AS inspection_number,
    lag(inspection_date) OVER in_time AS prev_inspection_date,
    date_sub('day', prev_inspection_date, inspection_date) AS days_since_prev
FROM clean_inspections JOIN link_establishment_ids USING (camis)
WHERE inspection_date IS NOT NULL
GROUP BY group_camis, inspection_date
WINDOW in_time AS (PARTITION BY group_camis ORDER BY inspection_date)
