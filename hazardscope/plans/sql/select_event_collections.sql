-- Every event collection, as DuckDB SQL.
SELECT id, items_href FROM stac_collections WHERE ends_with(id, 'events')
