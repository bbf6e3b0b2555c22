-- Impact rows that cannot enter a series, one row per reason, as DuckDB SQL.
WITH r AS (
    SELECT id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, properties."monty:corr_id" AS corr_id,
        properties."monty:impact_detail"."value" AS value,
        properties."monty:impact_detail" IS NULL AS no_detail,
        regexp_extract(properties."monty:corr_id", '([0-9]{8})', 1) AS digits
    FROM impact_items
),
f AS (
    SELECT *,
        NOT (length(digits) = 8 AND substr(digits, 1, 4) <> '0000' AND try_strptime(digits, '%Y%m%d') IS NOT NULL)
            OR corr_id IS NULL AS no_date,
        value IS NOT NULL AND NOT coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
            AS bad_value
    FROM r
)
SELECT id, fetched_at, 'no_date' AS reason, corr_id, value FROM f WHERE no_date
UNION ALL SELECT id, fetched_at, 'bad_value', corr_id, value FROM f WHERE bad_value
UNION ALL SELECT id, fetched_at, 'no_detail', corr_id, value FROM f WHERE no_detail
