-- uses: named_log_files
WITH errors AS (
    SELECT regexp_extract(file_path, '^(.*)/', 1) AS folder, logged_at, status,
           logged_at - lag(logged_at) OVER (PARTITION BY folder ORDER BY logged_at) AS gap
    FROM named_log_files
    WHERE status >= 400 AND contains(file_path, '/')
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
              OVER (PARTITION BY folder ORDER BY logged_at) AS episode
    FROM errors
)
SELECT folder, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS log_count,
       count(*) FILTER (status = 429) AS rate_limited_count
FROM numbered
GROUP BY folder, episode
