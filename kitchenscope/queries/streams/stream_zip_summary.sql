-- Once the stream has caught up, its table is the summary of the batch job.
-- uses: zip_period_summary
SELECT * FROM zip_period_summary
