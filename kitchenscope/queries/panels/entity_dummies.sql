-- The dummy-variable design in long form.
-- uses: complete_audits
SELECT
    audit_id,
    unnest(['const', 'cooler_temp', 'staff_on_duty', 'meals_served', 'days_since_cleaning']) AS term,
    unnest([1, cooler_temp, staff_on_duty, meals_served, days_since_cleaning]) AS value
FROM complete_audits
UNION ALL
SELECT audit_id, 'ent_' || camis, 1
FROM complete_audits
WHERE camis > (SELECT min(camis) FROM complete_audits)
