-- The files named like logs, with the details of their name and their lines.
SELECT file_path, part.prefix, part.status::INTEGER AS status,
       make_timestamp(part.epoch::BIGINT * 1000000) AS logged_at,
       string_split(log_text, chr(10)) AS lines
FROM (
    SELECT *, regexp_extract(string_split(file_path, '/')[-1], '^(.+)_(\d{3})_(\d{1,10})\.log$',
                             ['prefix', 'status', 'epoch']) AS part
    FROM response_logs
    WHERE regexp_matches(file_path, '[^/]_\d{3}_\d{1,10}\.log$')
)
