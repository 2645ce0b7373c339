WITH applied AS (
    SELECT DISTINCT ON (p.stats_date, p.sku)
           p.* EXCLUDE (line_id, run_id, fault, run_accepted),
           min(sent_at) OVER (PARTITION BY p.stats_date, p.sku) AS first_sent_at
    FROM prepare_results p
    JOIN result_uploads u ON u.line_id = p.line_id
    WHERE run_accepted
    ORDER BY sent_at DESC, p.line_id DESC
)
SELECT a.* EXCLUDE (first_sent_at), coalesce(r.created_at, first_sent_at) AS created_at,
       if(r.id IS NULL, 'inserted', 'updated') AS action, r.id AS kept_id
FROM applied a
LEFT JOIN recommendations r USING (stats_date, sku)
UNION ALL
SELECT * EXCLUDE (id), 'kept', id
FROM recommendations
ANTI JOIN applied USING (stats_date, sku)
