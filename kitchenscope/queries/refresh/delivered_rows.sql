-- The rows of the pulls, each once.
SELECT DISTINCT * FROM refresh_rows
