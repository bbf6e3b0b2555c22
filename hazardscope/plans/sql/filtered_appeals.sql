-- Appeals started after 2021 in the region countries, as DuckDB SQL.
WITH regions(region, iso3) AS (
    VALUES ('drc', 'COD'), ('drc', 'COG'), ('drc', 'RWA'), ('drc', 'BDI'), ('moz', 'MOZ'), ('moz', 'AGO')
),
parsed AS (
    SELECT id, code, country.iso3 AS iso3, dtype.name AS hazard,
        CASE WHEN regexp_full_match(start_date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_strptime(
             regexp_extract(start_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || 'T' ||
             coalesce(nullif(regexp_extract(start_date, '^[0-9-]{10}[T ]([0-9:]{8})', 1), ''), '00:00:00') || '.' ||
             rpad(substr(regexp_extract(start_date, '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 1, 6), 6, '0') ||
             CASE WHEN regexp_extract(start_date, '([+-][0-9]{2}:[0-9]{2})$', 1) = '' THEN '+00:00'
                  ELSE regexp_extract(start_date, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
             '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END AS start_datetime,
        CASE WHEN regexp_full_match(end_date, '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_strptime(
             regexp_extract(end_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || 'T' ||
             coalesce(nullif(regexp_extract(end_date, '^[0-9-]{10}[T ]([0-9:]{8})', 1), ''), '00:00:00') || '.' ||
             rpad(substr(regexp_extract(end_date, '^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)', 1), 1, 6), 6, '0') ||
             CASE WHEN regexp_extract(end_date, '([+-][0-9]{2}:[0-9]{2})$', 1) = '' THEN '+00:00'
                  ELSE regexp_extract(end_date, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
             '%Y-%m-%dT%H:%M:%S.%f%z') AT TIME ZONE 'UTC' END AS end_datetime
    FROM appeal_records
),
filtered AS (
    SELECT p.id, p.code, r.region, p.iso3, p.hazard, p.start_datetime, p.end_datetime
    FROM parsed p JOIN regions r ON p.iso3 = r.iso3
    WHERE p.start_datetime > TIMESTAMP '2021-01-01 00:00:00'
)
SELECT id, code, region, iso3, hazard, start_datetime, end_datetime FROM filtered
