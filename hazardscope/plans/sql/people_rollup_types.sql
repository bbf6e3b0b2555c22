-- Alternative impact type per item with person groups as people, as DuckDB SQL.
WITH d AS (
    SELECT id, coalesce(properties."monty:impact_detail".category, '') AS category,
           coalesce(properties."monty:impact_detail"."type", 'unknown') AS t
    FROM impact_items
)
SELECT id, category,
    t || '_' || CASE WHEN starts_with(category, 'adult') OR starts_with(category, 'children')
                       OR starts_with(category, 'men') OR starts_with(category, 'women') THEN 'people'
                     ELSE category END AS impact_type
FROM d
