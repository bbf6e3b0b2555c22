-- Median ratio of two sources' figures for the disasters that both report, as DuckDB SQL.
WITH latest AS (
    SELECT file_name, properties FROM impact_items
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
measured AS (
    SELECT
        CASE WHEN starts_with(file_name, '_') THEN 'desinventar' ELSE split_part(file_name, '_', 1) END AS source,
        properties."monty:corr_id" AS corr_id,
        coalesce(properties."monty:impact_detail"."type", 'unknown') AS dtype,
        coalesce(properties."monty:impact_detail".category, '') AS cat,
        trim(properties."monty:impact_detail"."value") AS v
    FROM latest
),
figures AS (
    SELECT source, corr_id,
        replace(dtype || '_' || CASE
            WHEN starts_with(cat, 'adult') OR starts_with(cat, 'children') THEN 'people_disag'
            WHEN starts_with(cat, 'houses') OR starts_with(cat, 'buildings') THEN 'structures'
            WHEN starts_with(cat, 'livestock') OR starts_with(cat, 'animals') OR starts_with(cat, 'cattle') THEN 'animals'
            ELSE cat END, '_', ' ') AS impact_type,
        sum(CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(v AS DOUBLE) END) AS figure
    FROM measured WHERE corr_id IS NOT NULL
    GROUP BY ALL HAVING figure > 0
)
SELECT a.source AS source_a, b.source AS source_b, a.impact_type, count(*) AS disasters,
    median(a.figure / b.figure) AS median_ratio
FROM figures a JOIN figures b
    ON a.corr_id = b.corr_id AND a.impact_type = b.impact_type AND a.source < b.source
GROUP BY ALL
