-- Landed rows and distinct ids per table, collection and UTC fetch day, as DuckDB SQL.
SELECT 'impact_items' AS table_name, collection, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM impact_items GROUP BY ALL
UNION ALL
SELECT 'event_items', collection, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT id)
FROM event_items GROUP BY ALL
