-- Decodes only the entities of é and è, the two letters beyond ASCII that the rules look at.
WITH latest AS (
    SELECT url, max(fetched_at) FILTER (html IS NOT NULL) AS fetched_at,
           regexp_replace(arg_max(html, fetched_at), '(?is)<!--.*?-->|<script.*?</script>', '', 'g')
               AS visible
    FROM detail_pages
    GROUP BY url
), listed AS (
    SELECT url, fetched_at, regexp_extract_all(visible,
        '(?s)<li\s(?:[^>]*\s)?class=["''](?:[^"'']*\s)?'
        || 'product-description-list_descriptionList__listItem__lTdIL'
        || '(?:\s[^"'']*)?["''][^>]*>(.*?)</li>', 1) AS entries
    FROM latest
), stated AS (
    SELECT *, list_filter([
        lower(regexp_replace(regexp_replace(regexp_replace(entry, '<[^>]*>', '', 'g'),
            '(?i)&(eacute|#201|#233|#xC9|#xE9);', 'é', 'g'),
            '(?i)&(egrave|#200|#232|#xC8|#xE8);', 'è', 'g'))
        FOR entry IN entries
    ], lambda text: contains(text, 'état'))[1] AS said
    FROM listed
)
SELECT url, fetched_at, len(entries)::INTEGER AS entry_count,
       CASE WHEN contains(said, 'quette') THEN 'état neuf'
            WHEN contains(said, 'jamais') THEN 'excellent état'
            WHEN contains(said, 'très') THEN 'très bon état'
            WHEN contains(said, 'bon') OR contains(said, 'correct') THEN 'bon état'
            WHEN said IS NOT NULL THEN 'unmapped' END AS condition
FROM stated
