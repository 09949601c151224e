-- Per reviewer: cohort, usable reviews, reviews in an elite year, reviews scored against neighbouring years.
WITH latest AS (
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
years AS (SELECT business_id, year(d) AS y FROM usable GROUP BY ALL),
scored AS (
    SELECT u.user_id, count(*) AS n FROM usable u
    JOIN years b ON b.business_id = u.business_id AND b.y = year(u.d) - 1
    JOIN years a ON a.business_id = u.business_id AND a.y = year(u.d) + 1
    GROUP BY u.user_id
),
written AS (SELECT user_id, count(*) AS n FROM usable GROUP BY user_id),
active AS (
    SELECT u.user_id, count(*) AS n FROM usable u JOIN reviewers r ON r.user_id = u.user_id
    WHERE list_contains(r.elite, strftime(u.d, '%Y'))
    GROUP BY u.user_id
)
SELECT r.user_id,
       CASE WHEN coalesce(list_contains(r.elite, 'None'), false) THEN 'normal' ELSE 'elite' END AS cohort,
       CAST(coalesce(w.n, 0) AS BIGINT) AS usable_reviews,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_elite_reviews,
       CAST(coalesce(s.n, 0) AS BIGINT) AS scored_yearly_reviews
FROM reviewers r
LEFT JOIN written w ON w.user_id = r.user_id
LEFT JOIN active a ON a.user_id = r.user_id
LEFT JOIN scored s ON s.user_id = r.user_id
