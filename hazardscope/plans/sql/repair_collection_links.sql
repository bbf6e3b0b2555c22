-- Item links with the 'stac' segment restored, as DuckDB SQL.
WITH parts AS (SELECT id, items_href, string_split(items_href, '/') AS p FROM stac_collections)
SELECT id, items_href,
    CASE WHEN items_href IS NULL THEN NULL
         WHEN list_contains(p, 'stac') THEN items_href
         WHEN len(p) >= 3 THEN array_to_string(list_concat(p[1:3], ['stac'], p[4:]), '/')
         ELSE array_to_string(list_concat(p, ['stac']), '/') END AS repaired_href
FROM parts
