-- Each audit variable's spread within and between establishments.
WITH cells AS (
    SELECT
        camis,
        unnest(['demerits', 'cooler_temp', 'staff_on_duty', 'meals_served', 'days_since_cleaning', 'seats']) AS variable,
        unnest([demerits, cooler_temp, staff_on_duty, meals_served, days_since_cleaning, seats]) AS value
    FROM audit_panel
), centred AS (
    SELECT
        *,
        avg(value) OVER own AS entity_mean,
        avg(value) OVER (PARTITION BY variable) AS overall_mean,
        min(value) OVER own < max(value) OVER own AS varies
    FROM cells
    WHERE camis IS NOT NULL AND isfinite(value)
    WINDOW own AS (PARTITION BY variable, camis)
)
SELECT
    variable,
    count(*) AS n_obs,
    count(DISTINCT camis) AS n_entities,
    count(DISTINCT camis) FILTER (varies) AS varying_entities,
    varying_entities = 0 AS absorbed,
    avg(value) AS mean,
    if(absorbed, 0, sqrt(avg((value - entity_mean) ^ 2))) AS within_sd,
    sqrt(avg((entity_mean - overall_mean) ^ 2)) AS between_sd
FROM centred
GROUP BY variable
