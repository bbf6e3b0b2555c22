-- Impact collections still to download, as DuckDB SQL.
SELECT id, items_href FROM stac_collections
WHERE ends_with(id, '-impacts') AND NOT (starts_with(id, 'desinventar') OR starts_with(id, 'emdat')
      OR starts_with(id, 'gdacs') OR starts_with(id, 'idmc'))
