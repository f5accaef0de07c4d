-- uses: named_log_files
WITH moments AS (
    SELECT CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/', 1) END AS folder,
           logged_at,
           count(*) FILTER (status = 429) AS limited,
           max(try_cast(regexp_extract(lower(lines[5]), '''retry-after'': ''(\d+)''', 1) AS INTEGER))
               FILTER (status = 429 AND starts_with(lines[5], 'RESP_HEADERS: ')) AS pause
    FROM named_log_files
    GROUP BY ALL
), timed AS (
    SELECT *, date_diff('second', logged_at,
                        lead(logged_at) OVER (PARTITION BY folder ORDER BY logged_at)) AS waited
    FROM moments
)
SELECT folder, logged_at::DATE AS log_date, sum(limited)::BIGINT AS rate_limited_count,
       count(pause) AS pause_count, sum(pause)::BIGINT AS pause_seconds,
       count(*) FILTER (waited < pause) AS cut_short_count
FROM timed
WHERE limited > 0
GROUP BY ALL
