-- The scored history rebuilt from the merged rows.
-- uses: scored_history with upsert_refreshed_rows as clean_inspections
SELECT * FROM scored_history
