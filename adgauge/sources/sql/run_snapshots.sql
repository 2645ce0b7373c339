SELECT DISTINCT ON (folder) if(trim(name, '.') = '', 'local', name) AS folder, * EXCLUDE (name)
FROM (
    SELECT regexp_replace(run_id, '[^\w.-]+', '_', 'g') AS name, run_id, count(*) AS line_count,
           min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM result_uploads
    GROUP BY run_id
)
ORDER BY last_line_id DESC
