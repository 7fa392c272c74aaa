-- The audits with an establishment and finite model variables.
SELECT *
FROM audit_panel
WHERE camis IS NOT NULL
    AND isfinite(demerits)
    AND isfinite(cooler_temp)
    AND staff_on_duty IS NOT NULL
    AND meals_served IS NOT NULL
    AND days_since_cleaning IS NOT NULL
