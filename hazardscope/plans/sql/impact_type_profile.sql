-- Raw detail type and category pairs with counts, impact type and class, as DuckDB SQL.
WITH pairs AS (
    SELECT properties."monty:impact_detail"."type" AS type, properties."monty:impact_detail".category AS category,
           count(*) AS rows
    FROM impact_items GROUP BY ALL
),
labelled AS (
    SELECT *, replace(coalesce(type, 'unknown') || '_' || CASE
            WHEN starts_with(coalesce(category, ''), 'adult') OR starts_with(coalesce(category, ''), 'children') THEN 'people_disag'
            WHEN starts_with(coalesce(category, ''), 'houses') OR starts_with(coalesce(category, ''), 'buildings') THEN 'structures'
            WHEN starts_with(coalesce(category, ''), 'livestock') OR starts_with(coalesce(category, ''), 'animals')
                 OR starts_with(coalesce(category, ''), 'cattle') THEN 'animals'
            ELSE coalesce(category, '') END, '_', ' ') AS impact_type
    FROM pairs
)
SELECT type, category, rows, impact_type,
    CASE impact_type
        WHEN 'affected direct people' THEN 'Affected'
        WHEN 'affected total people' THEN 'Affected'
        WHEN 'affected indirect people' THEN 'Affected Indirect'
        WHEN 'cost local currency' THEN 'Cost Local Currency'
        WHEN 'cost usd uncertain' THEN 'Cost USD'
        WHEN 'death people' THEN 'Deaths'
        WHEN 'relocated people' THEN 'Displaced'
        WHEN 'displaced internal people' THEN 'Displaced'
        WHEN 'evacuated people' THEN 'Evacuated'
        ELSE 'Other' END AS impact_class
FROM labelled
