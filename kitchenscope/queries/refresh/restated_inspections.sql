-- Each inspection as its latest pull states it.
-- uses: rolled_up_inspections with restated_rows as clean_inspections
SELECT * FROM rolled_up_inspections
