-- Repeated rows and ids and unusable rows per impact collection, as DuckDB SQL.
WITH f AS (
    SELECT *, regexp_extract(properties."monty:corr_id", '([0-9]{8})', 1) AS digits,
        trim(properties."monty:impact_detail"."value") AS v
    FROM impact_items
),
ids AS (
    SELECT collection, count(*) FILTER (WHERE n > 1) AS multi_version_ids
    FROM (SELECT collection, id, count(DISTINCT fetched_at) AS n FROM impact_items GROUP BY collection, id)
    GROUP BY collection
)
SELECT f.collection, count(*) AS rows,
    count(*) - count(DISTINCT (f.id, f.collection, f.file_name, f.fetched_at, f.bbox, f.properties)) AS repeat_rows,
    any_value(ids.multi_version_ids) AS multi_version_ids,
    count(*) FILTER (WHERE f.digits IS NULL OR NOT (length(f.digits) = 8 AND substr(f.digits, 1, 4) <> '0000'
                     AND try_strptime(f.digits, '%Y%m%d') IS NOT NULL)) AS undated_rows,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(f.v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
        AS no_quantity_rows,
    count(*) FILTER (WHERE coalesce(len(f.properties."monty:country_codes"), 0) = 0) AS no_country_rows
FROM f JOIN ids ON f.collection = ids.collection
GROUP BY f.collection
