-- Every ZIP's monthly series, its last twelve months and its value a year before.
-- uses: scored_history, zip_period_summary
SELECT
    month.zipcode,
    month.period,
    row_number() OVER (PARTITION BY month.zipcode ORDER BY month.period) AS position,
    month.inspections,
    month.mean_hygiene_index,
    count(*) AS trailing_inspections,
    avg(recent.hygiene_index) AS trailing_mean,
    any_value(earlier.mean_hygiene_index) AS year_ago_mean
FROM zip_period_summary AS month
JOIN scored_history AS recent
    ON recent.zipcode = month.zipcode
    AND recent.inspection_date >= month.period - INTERVAL 11 MONTH
    AND recent.inspection_date < month.period + INTERVAL 1 MONTH
LEFT JOIN zip_period_summary AS earlier
    ON earlier.zipcode = month.zipcode AND earlier.period = month.period - INTERVAL 12 MONTH
GROUP BY month.zipcode, month.period, month.inspections, month.mean_hygiene_index
