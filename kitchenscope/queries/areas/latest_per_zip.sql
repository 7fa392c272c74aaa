-- Each ZIP's most recent summary row.
-- uses: zip_period_summary
SELECT *, date_diff('month', period, max(period) OVER ()) AS months_behind
FROM zip_period_summary
QUALIFY period = max(period) OVER (PARTITION BY zipcode)
