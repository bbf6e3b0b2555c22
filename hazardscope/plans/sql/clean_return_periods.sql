-- Comparable 1-in-5 values of the six ranked sources, as DuckDB SQL.
WITH rp AS (
    WITH series AS (
        WITH offers AS (
            SELECT glide AS code, description, 0 AS scheme_rank, row_no FROM hazard_taxonomy
            UNION ALL SELECT em_dat, description, 1, row_no FROM hazard_taxonomy
            UNION ALL SELECT undrr, description, 2, row_no FROM hazard_taxonomy
        ),
        lookup AS (
            SELECT code, replace(description, '/', '-') AS description
            FROM (
                SELECT *, row_number() OVER (PARTITION BY code ORDER BY scheme_rank, row_no DESC) AS rn
                FROM offers WHERE code IS NOT NULL AND description IS NOT NULL
            ) WHERE rn = 1
        ),
        raw AS (
            SELECT
                id,
                CASE WHEN starts_with(file_name, '_') THEN 'desinventar' ELSE split_part(file_name, '_', 1) END AS source,
                regexp_extract(properties."monty:corr_id", '([0-9]{8})', 1) AS digits,
                CASE WHEN len(properties."monty:country_codes") > 0 THEN properties."monty:country_codes"[-1] ELSE 'unknown' END AS country,
                CASE WHEN len(properties."monty:hazard_codes") > 0 THEN properties."monty:hazard_codes"[-1] ELSE 'unknown' END AS tag,
                coalesce(properties."monty:impact_detail"."type", 'unknown') AS dtype,
                coalesce(properties."monty:impact_detail".category, '') AS cat,
                trim(properties."monty:impact_detail"."value") AS v,
                properties."monty:corr_id" AS corr_id
            FROM impact_items
        ),
        rows AS (
            SELECT
                id, source, country, tag, corr_id,
                CASE WHEN length(digits) = 8 AND substr(digits, 1, 4) <> '0000'
                     THEN CAST(try_strptime(digits, '%Y%m%d') AS DATE) END AS date,
                dtype || '_' || CASE
                    WHEN starts_with(cat, 'adult') OR starts_with(cat, 'children') THEN 'people_disag'
                    WHEN starts_with(cat, 'houses') OR starts_with(cat, 'buildings') THEN 'structures'
                    WHEN starts_with(cat, 'livestock') OR starts_with(cat, 'animals') OR starts_with(cat, 'cattle') THEN 'animals'
                    ELSE cat END AS impact_type,
                CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(v AS DOUBLE) END AS quantity
            FROM raw
        )
        SELECT r.id, r.source, r.country, r.date, coalesce(l.description, r.tag) AS hazard, r.tag,
               r.impact_type, r.quantity, r.corr_id
        FROM rows r LEFT JOIN lookup l ON r.tag = l.code
        WHERE r.date IS NOT NULL
    ),
    labelled AS (
        SELECT source, country, hazard, replace(impact_type, '_', ' ') AS impact_type, date, quantity FROM series
    ),
    ranked AS (
        SELECT *,
            row_number() OVER w AS rn,
            count(*) OVER w AS n,
            max(year(date)) OVER w - min(year(date)) OVER w + 1 AS t
        FROM labelled
        WINDOW w AS (PARTITION BY source, country, hazard, impact_type ORDER BY quantity DESC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    )
    SELECT source, country, hazard, impact_type,
        count(*) AS impact_count,
        max(t) AS timeframe,
        CASE WHEN count(*) = 1 THEN max(quantity) ELSE trunc(avg(quantity)) END AS rp_1,
        CASE WHEN count(*) = 1 THEN max(quantity) ELSE trunc(avg(CASE WHEN rn <= least(greatest(1, floor(t / 2.0)), n) THEN quantity END)) END AS rp_2,
        CASE WHEN count(*) = 1 THEN max(quantity) ELSE trunc(avg(CASE WHEN rn <= least(greatest(1, floor(t / 5.0)), n) THEN quantity END)) END AS rp_5,
        CASE WHEN count(*) = 1 THEN max(quantity) ELSE trunc(avg(CASE WHEN rn <= least(greatest(1, floor(t / 10.0)), n) THEN quantity END)) END AS rp_10,
        CASE WHEN count(*) = 1 THEN max(quantity) ELSE trunc(avg(CASE WHEN rn <= least(greatest(1, floor(t / 20.0)), n) THEN quantity END)) END AS rp_20
    FROM ranked
    GROUP BY source, country, hazard, impact_type
),
classified AS (
    SELECT *, CASE impact_type
            WHEN 'affected direct people' THEN 'Affected'
            WHEN 'affected total people' THEN 'Affected'
            WHEN 'affected indirect people' THEN 'Affected Indirect'
            WHEN 'cost local currency' THEN 'Cost Local Currency'
            WHEN 'cost usd uncertain' THEN 'Cost USD'
            WHEN 'death people' THEN 'Deaths'
            WHEN 'relocated people' THEN 'Displaced'
            WHEN 'displaced internal people' THEN 'Displaced'
            WHEN 'evacuated people' THEN 'Evacuated'
            ELSE 'Other' END AS mapped_impact_type
    FROM rp
    WHERE source IN ('desinventar', 'emdat', 'gdacs', 'idmc', 'gfd', 'pdc') AND timeframe > 4
),
rates AS (
    SELECT iso3, arg_max_null(usd_to_local, row_no) AS usd_to_local FROM exchange_rates GROUP BY iso3
),
converted AS (
    SELECT c.source, c.country, c.hazard, c.impact_type, c.impact_count, c.timeframe,
    CASE WHEN c.mapped_impact_type = 'Cost Local Currency' THEN 'Cost USD' ELSE c.mapped_impact_type END AS mapped_impact_type,
    (c.mapped_impact_type = 'Cost Local Currency' AND r.iso3 IS NULL) AS rate_missing,
    CASE WHEN c.mapped_impact_type <> 'Cost Local Currency' OR r.iso3 IS NULL THEN c.rp_5
         WHEN r.usd_to_local IS NULL OR r.usd_to_local = 0 THEN NULL
         ELSE c.rp_5 / r.usd_to_local END AS rp_5
    FROM classified c LEFT JOIN rates r ON c.country = r.iso3
    WHERE c.mapped_impact_type <> 'Other'
)
SELECT country, hazard, source, impact_type, mapped_impact_type, impact_count, timeframe, rp_5, rate_missing
FROM converted
