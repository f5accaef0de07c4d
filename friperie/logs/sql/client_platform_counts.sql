-- uses: named_log_files
WITH agents AS (
    SELECT prefix, status, CASE WHEN lines[4] ^@ 'REQ_HEADERS: '
        THEN regexp_extract_all(lower(lines[4]), '''user-agent'': ''([^'']*)''', 1)[1] END AS agent
    FROM named_log_files
)
SELECT prefix, status,
       CASE WHEN agent IS NULL THEN 'unknown'
            WHEN contains(agent, 'windows nt') THEN 'Windows'
            WHEN contains(agent, 'android') THEN 'Android'
            WHEN regexp_matches(agent, 'iphone|ipad|ios') THEN 'iOS'
            WHEN regexp_matches(agent, 'macintosh|mac os x') THEN 'macOS'
            WHEN contains(agent, 'linux') THEN 'Linux'
            ELSE 'Windows' END AS platform,
       platform IN ('Android', 'iOS') AS is_mobile,
       count(*) AS log_count
FROM agents
GROUP BY prefix, status, platform
