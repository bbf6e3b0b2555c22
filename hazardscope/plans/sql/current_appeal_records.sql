-- One row per appeal id with its latest modification and number of versions, as DuckDB SQL.
WITH v AS (
    SELECT id, code, start_date, end_date, country.iso3 AS iso3, dtype.name AS hazard, status,
           amount_requested, amount_funded, modified_at
    FROM appeal_records
),
c AS (SELECT id, count(DISTINCT modified_at) AS versions, max(modified_at) AS latest FROM v GROUP BY id)
SELECT DISTINCT v.* REPLACE (v.modified_at AT TIME ZONE 'UTC' AS modified_at), c.versions FROM v JOIN c ON v.id = c.id AND v.modified_at = c.latest
