-- Takes one field at a time off the front of each line. A line on which that gets stuck is malformed.
WITH RECURSIVE numbered AS (
    SELECT file_path AS source_file, row_number() OVER (PARTITION BY file_path ORDER BY row_id) - 1 AS row_num,
           if(file_path LIKE 'bank/%', ';', ',') AS sep, line
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM raw_line)
    WHERE line <> ''
), progress AS (
    SELECT source_file, row_num, sep, line || sep AS rest, []::VARCHAR[] AS fields FROM numbered
    UNION ALL
    SELECT source_file, row_num, sep, rest[length(taken) + 1:],
           list_append(fields, if(taken[1] = '"', replace(taken[2:-3], '""', '"'), taken[:-2]))
    FROM (
        SELECT *, if(sep = ';', regexp_extract(rest, '^("([^"]|"")*"|[^";][^;]*|);'),
                                regexp_extract(rest, '^("([^"]|"")*"|[^",][^,]*|),')) AS taken
        FROM progress
    )
    WHERE taken <> ''
)
SELECT source_file, row_num, fields
FROM numbered LEFT JOIN (SELECT * FROM progress WHERE rest = '') USING (source_file, row_num)
