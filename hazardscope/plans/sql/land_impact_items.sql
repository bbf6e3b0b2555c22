-- Impact items as a typed table with their storage folder name, as DuckDB SQL.
SELECT id, collection, replace(collection, '-', '_') AS collection_dir, file_name, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    properties."monty:corr_id" AS corr_id, properties."monty:country_codes" AS country_codes,
    properties."monty:hazard_codes" AS hazard_codes, properties."monty:impact_detail"."type" AS detail_type,
    properties."monty:impact_detail".category AS detail_category,
    properties."monty:impact_detail"."value" AS detail_value
FROM impact_items
