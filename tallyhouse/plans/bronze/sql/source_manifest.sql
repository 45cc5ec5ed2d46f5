WITH files AS (
    SELECT file_path, count(*) AS lines, string_agg(as_text(line_text) || chr(10), '' ORDER BY row_id) AS content
    FROM raw_line
    GROUP BY file_path
)
SELECT file_path, string_split(file_path, '/')[1] AS source, string_split(file_path, '/')[2] AS tbl,
       strlen(content) AS n_bytes, lines - 1 AS n_rows, sha256(content) AS sha256
FROM files
