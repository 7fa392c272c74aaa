-- Once the stream has caught up, its table is the history of the batch job.
-- uses: establishment_history
SELECT * FROM establishment_history
