-- The ZIPs that the summary has.
-- uses: zip_period_summary
SELECT DISTINCT zipcode FROM zip_period_summary
