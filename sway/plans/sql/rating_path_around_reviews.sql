-- Mean gap between a review and its business's monthly rating up to twelve months away.
WITH latest AS (
    -- the latest delivered version of each review; copies are identical rows
    SELECT DISTINCT r.review_id, r.user_id, r.business_id, r.stars, r.date
    FROM reviews r
    WHERE r.ingested_at = (SELECT max(x.ingested_at) FROM reviews x WHERE x.review_id = r.review_id)
),
usable AS (
    SELECT review_id, user_id, business_id, stars, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d
    FROM latest
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
monthly AS (
    SELECT business_id, year(d) * 12 + month(d) AS m, avg(stars) AS rating FROM usable GROUP BY ALL
)
SELECT CASE WHEN coalesce(list_contains(r.elite, 'None'), false) THEN 'normal' ELSE 'elite' END AS cohort, CAST(x.m - (year(u.d) * 12 + month(u.d)) AS INTEGER) AS month_offset, count(*) AS compared_reviews, avg(abs(x.rating - u.stars)) AS mean_gap
FROM usable u JOIN reviewers r ON r.user_id = u.user_id
JOIN monthly x ON x.business_id = u.business_id AND abs(x.m - (year(u.d) * 12 + month(u.d))) BETWEEN 1 AND 12
GROUP BY ALL
