-- All delivered appeal records as one typed table, as DuckDB SQL.
SELECT id, code, start_date, end_date, country.iso3 AS iso3, dtype.name AS hazard,
    modified_at AT TIME ZONE 'UTC' AS modified_at FROM appeal_records
