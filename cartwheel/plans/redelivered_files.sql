-- Files with the same lines in the same order as a file that landed earlier.
WITH line AS (
    SELECT source_file, line_no, any_value(body) AS body, max(landed_at) AS landed_at
    FROM event_lines GROUP BY source_file, line_no),
file AS (
    SELECT source_file, max(landed_at) AS landed_at, count(*) AS lines, list(body ORDER BY line_no) AS content
    FROM line GROUP BY source_file),
ranked AS (
    SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file) AS original_file
    FROM file)
SELECT source_file, landed_at, original_file, lines FROM ranked WHERE source_file <> original_file
