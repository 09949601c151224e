-- Mean stars of the ten reviews before and after each review of a business, same day excluded.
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
sides AS (
    SELECT u.review_id, u.user_id, u.business_id, u.stars, u.d,
           e.m AS earlier_mean, CAST(e.c AS INTEGER) AS earlier_count,
           l.m AS later_mean, CAST(l.c AS INTEGER) AS later_count
    FROM usable u,
    LATERAL (
        SELECT avg(stars) AS m, count(*) AS c FROM (
            SELECT x.stars FROM usable x
            WHERE x.business_id = u.business_id AND x.d < u.d
            ORDER BY x.d DESC, x.review_id DESC
            LIMIT 10)
    ) e,
    LATERAL (
        SELECT avg(stars) AS m, count(*) AS c FROM (
            SELECT x.stars FROM usable x
            WHERE x.business_id = u.business_id AND x.d > u.d
            ORDER BY x.d ASC, x.review_id ASC
            LIMIT 10)
    ) l
)
SELECT review_id, business_id, earlier_mean, earlier_count, later_mean, later_count
FROM sides
