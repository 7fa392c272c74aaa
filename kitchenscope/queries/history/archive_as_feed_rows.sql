-- The archive in the feed's layout, with its descriptions standing in for codes.
SELECT *, postal_code AS zipcode, violation_description AS violation_code
FROM archive_rows
