-- One scored history of feed and archive.
-- uses: scored_history with backfilled_inspections as rolled_up_inspections
SELECT * EXCLUDE (source), source FROM scored_history
