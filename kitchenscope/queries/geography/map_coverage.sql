-- ZIPs with boundaries, with inspections, or with both.
-- uses: rolled_up_inspections
SELECT
    zipcode,
    coalesce(outlines, 0) AS boundaries,
    coalesce(visits, 0) AS inspections,
    CASE WHEN outlines IS NULL THEN 'no_boundary' WHEN visits IS NULL THEN 'no_data' ELSE 'mapped' END AS coverage
FROM (
    SELECT lpad(left(zipcode, 5), 5, '0') AS zipcode, count(*) AS outlines
    FROM zip_areas
    WHERE geometry IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (SELECT zipcode, count(*) AS visits FROM rolled_up_inspections GROUP BY ALL) USING (zipcode)
WHERE zipcode IS NOT NULL
