-- Usable reviews written in a year listed in the author's elite list.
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
)
SELECT u.review_id, u.user_id, u.business_id, u.stars, u.d AS date, CAST(year(u.d) AS INTEGER) AS year
FROM usable u JOIN reviewers r ON r.user_id = u.user_id
WHERE list_contains(r.elite, strftime(u.d, '%Y'))
