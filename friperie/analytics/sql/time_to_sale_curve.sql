-- uses: current_search_listings
WITH seen AS (
    SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           min(snapshot_date) FILTER (sold) AS sold_on
    FROM search_snapshots
    GROUP BY id
), watched AS (
    SELECT parent_cat, sold_on IS NOT NULL AS was_sold,
           first_seen - created_at::DATE AS first_age,
           coalesce(sold_on, last_seen) - created_at::DATE AS last_age
    FROM current_search_listings JOIN seen USING (id)
    WHERE first_age >= 0 AND last_age > first_age
), sales AS (
    SELECT parent_cat, last_age::INTEGER AS age_days, count(*) AS sold_count
    FROM watched
    WHERE was_sold
    GROUP BY ALL
), exposed AS (
    SELECT parent_cat, age_days, (
        SELECT count(*) FROM watched
        WHERE watched.parent_cat IS NOT DISTINCT FROM sales.parent_cat
          AND first_age < age_days AND age_days <= last_age
    ) AS watched_count, sold_count
    FROM sales
)
SELECT *, product(1 - sold_count / watched_count)
          OVER (PARTITION BY parent_cat ORDER BY age_days) AS unsold_share
FROM exposed
