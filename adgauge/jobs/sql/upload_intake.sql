WITH sent AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM metric_uploads)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
), taken AS (
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM normalize_uploads)
    UNPIVOT INCLUDE NULLS (read_as FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
), cells AS (
    SELECT *,
           CASE WHEN column_name = 'stats_date' AND raw_value ~ '\d\d\.\d\d\.\d{4}' AND raw_value NOT LIKE '%0000'
                THEN try_strptime(raw_value, '%d.%m.%Y')::DATE END AS used_date,
           CASE WHEN try_cast(raw_value AS DOUBLE) <> try_cast(read_as AS DOUBLE)
                THEN read_as::DOUBLE END AS used_number
    FROM sent
    JOIN taken USING (line_id, column_name)
)
SELECT line_id, column_name,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN used_date IS NOT NULL THEN 'other_format'
            WHEN read_as IS NULL THEN 'unreadable'
            WHEN used_number IS NOT NULL THEN 'clamped' END AS finding,
       raw_value, used_date, used_number
FROM cells
WHERE finding IS NOT NULL
