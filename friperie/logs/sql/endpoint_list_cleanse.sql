WITH lists AS (
    SELECT file_path, string_split(log_text[strpos(log_text, E'\n\n') + 2:], chr(10)) AS lines
    FROM response_logs
    WHERE string_split(file_path, '/')[-1] ^@ 'host_list_' AND contains(log_text, E'\n\n')
), numbered AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, trim(unnest(lines), E' \t\r\f') AS line
    FROM lists
), firsts AS (
    SELECT file_path, line_no, regexp_replace(line, '^.*?://', '') AS endpoint
    FROM numbered
    WHERE NOT line ^@ '#' AND NOT contains(endpoint, '@') AND len(string_split(endpoint, ':')) = 2
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY file_path, line_no) = 1
)
SELECT (row_number() OVER (ORDER BY file_path, line_no))::INTEGER AS list_rank, endpoint, file_path
FROM firsts
QUALIFY list_rank <= 500
