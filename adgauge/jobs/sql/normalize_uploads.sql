WITH parsed AS (
    SELECT line_id, sku,
           try_cast(regexp_extract(stats_date, '^(\d{4}-\d{2}-\d{2})($|[ T])', 1) AS DATE) AS stats_date,
           try_cast(
               regexp_extract(COLUMNS(* EXCLUDE (line_id, sku, stats_date)),
                              '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               AS DOUBLE
           )
    FROM metric_uploads
), finite AS (
    SELECT line_id, sku, stats_date,
           nullif(nullif(COLUMNS(* EXCLUDE (line_id, sku, stats_date)), 'inf'::DOUBLE), '-inf'::DOUBLE)
    FROM parsed
)
SELECT * REPLACE (
    CASE WHEN cr1 < 0 THEN 0 WHEN cr1 > 1 THEN 1 ELSE cr1 END AS cr1,
    CASE WHEN cr2 < 0 THEN 0 WHEN cr2 > 1 THEN 1 ELSE cr2 END AS cr2,
    CASE WHEN redemption_prct < 0 THEN 0 WHEN redemption_prct > 1 THEN 1 ELSE redemption_prct END
        AS redemption_prct
)
FROM finite
