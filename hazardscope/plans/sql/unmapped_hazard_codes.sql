-- Distinct last hazard codes that the taxonomy cannot map, as DuckDB SQL.
WITH codes AS (
    SELECT glide AS code FROM hazard_taxonomy WHERE description IS NOT NULL
    UNION SELECT em_dat FROM hazard_taxonomy WHERE description IS NOT NULL
    UNION SELECT undrr FROM hazard_taxonomy WHERE description IS NOT NULL
),
tags AS (
    SELECT CASE WHEN len(properties."monty:hazard_codes") > 0 THEN properties."monty:hazard_codes"[-1]
                ELSE 'unknown' END AS code
    FROM impact_items
)
SELECT DISTINCT code FROM tags
WHERE code IS NULL OR code NOT IN (SELECT code FROM codes WHERE code IS NOT NULL)
ORDER BY code
