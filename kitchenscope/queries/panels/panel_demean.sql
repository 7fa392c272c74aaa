-- Each variable less its establishment's mean.
-- uses: complete_audits
SELECT
    audit_id,
    camis,
    entity_rows,
    CASE WHEN abs(COLUMNS('_within$')) < 1e-9 THEN 0 ELSE COLUMNS('_within$') END
FROM (
    SELECT
        audit_id,
        camis,
        count(*) OVER own AS entity_rows,
        demerits - avg(demerits) OVER own AS demerits_within,
        cooler_temp - avg(cooler_temp) OVER own AS cooler_temp_within,
        staff_on_duty - avg(staff_on_duty) OVER own AS staff_on_duty_within,
        meals_served - avg(meals_served) OVER own AS meals_served_within,
        days_since_cleaning - avg(days_since_cleaning) OVER own AS days_since_cleaning_within
    FROM complete_audits
    WINDOW own AS (PARTITION BY camis)
)
