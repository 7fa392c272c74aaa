-- The feed's inspections, and those of the archive that the feed lacks.
-- uses: rolled_up_inspections, rollup_by_description
SELECT *, 'feed' AS source FROM rolled_up_inspections
UNION ALL
SELECT * EXCLUDE (inspection_number, prev_inspection_date, days_since_prev), 'archive'
FROM rollup_by_description ANTI JOIN rolled_up_inspections USING (camis, inspection_date)
