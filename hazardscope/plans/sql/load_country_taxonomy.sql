-- ISO3 code to country name, last listed row winning, as DuckDB SQL.
SELECT iso3, arg_max_null(country, row_no) AS country FROM countries GROUP BY iso3
