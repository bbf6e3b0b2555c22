-- One hazard code lookup with scheme priority and last-row-wins, as DuckDB SQL.
WITH offers AS (
    SELECT glide AS code, description, 'glide' AS scheme, 0 AS scheme_rank, row_no FROM hazard_taxonomy
    UNION ALL SELECT em_dat, description, 'em_dat', 1, row_no FROM hazard_taxonomy
    UNION ALL SELECT undrr, description, 'undrr', 2, row_no FROM hazard_taxonomy
)
SELECT code, replace(description, '/', '-') AS description, scheme
FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY scheme_rank, row_no DESC) AS rn
    FROM offers WHERE code IS NOT NULL AND description IS NOT NULL
) WHERE rn = 1
