-- Dated impact rows of every series (repeats kept), as DuckDB SQL over the landed tables.
WITH offers AS (
    SELECT glide AS code, description, 0 AS scheme_rank, row_no FROM hazard_taxonomy
    UNION ALL SELECT em_dat, description, 1, row_no FROM hazard_taxonomy
    UNION ALL SELECT undrr, description, 2, row_no FROM hazard_taxonomy
),
lookup AS (
    SELECT code, replace(description, '/', '-') AS description
    FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY scheme_rank, row_no DESC) AS rn
        FROM offers WHERE code IS NOT NULL AND description IS NOT NULL
    ) WHERE rn = 1
),
raw AS (
    SELECT
        id,
        CASE WHEN starts_with(file_name, '_') THEN 'desinventar' ELSE split_part(file_name, '_', 1) END AS source,
        regexp_extract(properties."monty:corr_id", '([0-9]{8})', 1) AS digits,
        CASE WHEN len(properties."monty:country_codes") > 0 THEN properties."monty:country_codes"[-1] ELSE 'unknown' END AS country,
        CASE WHEN len(properties."monty:hazard_codes") > 0 THEN properties."monty:hazard_codes"[-1] ELSE 'unknown' END AS tag,
        coalesce(properties."monty:impact_detail"."type", 'unknown') AS dtype,
        coalesce(properties."monty:impact_detail".category, '') AS cat,
        trim(properties."monty:impact_detail"."value") AS v,
        properties."monty:corr_id" AS corr_id
    FROM impact_items
),
rows AS (
    SELECT
        id, source, country, tag, corr_id,
        CASE WHEN length(digits) = 8 AND substr(digits, 1, 4) <> '0000'
             THEN CAST(try_strptime(digits, '%Y%m%d') AS DATE) END AS date,
        dtype || '_' || CASE
            WHEN starts_with(cat, 'adult') OR starts_with(cat, 'children') THEN 'people_disag'
            WHEN starts_with(cat, 'houses') OR starts_with(cat, 'buildings') THEN 'structures'
            WHEN starts_with(cat, 'livestock') OR starts_with(cat, 'animals') OR starts_with(cat, 'cattle') THEN 'animals'
            ELSE cat END AS impact_type,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(v AS DOUBLE) END AS quantity
    FROM raw
)
SELECT r.id, r.source, r.country, r.date, coalesce(l.description, r.tag) AS hazard, r.tag,
       r.impact_type, r.quantity, r.corr_id
FROM rows r LEFT JOIN lookup l ON r.tag = l.code
WHERE r.date IS NOT NULL
