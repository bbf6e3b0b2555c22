-- Impact items with one column per property, as DuckDB SQL.
SELECT id,
    CASE WHEN starts_with(file_name, '_') THEN 'desinventar' ELSE split_part(file_name, '_', 1) END AS source,
    properties."monty:corr_id" AS corr_id,
    properties."monty:country_codes" AS country_codes,
    properties."monty:hazard_codes" AS hazard_codes,
    properties.datetime AS datetime,
    properties.title AS title,
    properties."monty:impact_detail"."type" AS detail_type,
    properties."monty:impact_detail".category AS detail_category,
    properties."monty:impact_detail"."value" AS detail_value,
    properties."monty:impact_detail".unit AS detail_unit,
    properties."monty:impact_detail".estimated_type AS detail_estimated_type
FROM impact_items
