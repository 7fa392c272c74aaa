-- The audit cells that are missing or invalid.
WITH numbers AS (
    SELECT
        audit_id,
        unnest(['demerits', 'cooler_temp', 'staff_on_duty', 'meals_served', 'days_since_cleaning']) AS column_name,
        unnest([demerits, cooler_temp, staff_on_duty, meals_served, days_since_cleaning]) AS value
    FROM audit_panel
), times AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(visit_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
                THEN try_cast(visit_time AS TIMESTAMP)
            WHEN regexp_full_match(visit_time, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(visit_time, '%m/%d/%Y')
        END AS parsed
    FROM audit_panel
)
SELECT audit_id, column_name, if(isinf(value), 'invalid', 'missing') AS problem, true AS drops_row
FROM numbers
WHERE value IS NULL OR NOT isfinite(value)
UNION ALL
SELECT audit_id, 'camis', 'missing', true FROM audit_panel WHERE camis IS NULL
UNION ALL
SELECT audit_id, 'visit_time', if(visit_time IS NULL, 'missing', 'invalid'), false FROM times WHERE parsed IS NULL
