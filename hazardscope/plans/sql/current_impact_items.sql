-- One row per impact item id with its latest fetch and number of versions, as DuckDB SQL.
WITH v AS (
    SELECT id, collection, file_name, fetched_at, properties."monty:corr_id" AS corr_id,
           properties."monty:impact_detail"."value" AS detail_value
    FROM impact_items
),
c AS (SELECT id, count(DISTINCT fetched_at) AS versions, max(fetched_at) AS latest FROM v GROUP BY id)
SELECT DISTINCT v.id, v.collection, v.file_name, v.fetched_at AT TIME ZONE 'UTC' AS fetched_at, v.corr_id,
       v.detail_value, c.versions
FROM v JOIN c ON v.id = c.id AND v.fetched_at = c.latest
