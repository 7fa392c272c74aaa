-- The history of the archive.
-- uses: establishment_history with archive_as_feed_rows as inspection_rows
SELECT * FROM establishment_history
