-- Once the stream has caught up, its table is the placed rows of the batch job.
-- uses: clean_with_boundaries
SELECT * FROM clean_with_boundaries
