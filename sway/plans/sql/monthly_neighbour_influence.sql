-- Hit rate against the adjacent months, beside that against the ten nearest reviews.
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
),
active AS (
    SELECT s.* FROM sides s JOIN reviewers r ON r.user_id = s.user_id
    WHERE list_contains(r.elite, strftime(s.d, '%Y'))
),
hits AS (
    SELECT review_id, user_id, stars, earlier_mean AS before, later_mean AS after,
           CAST((round(stars - earlier_mean, 9) > 0.1 AND round(later_mean - earlier_mean, 9) > 0.1)
             OR (round(earlier_mean - stars, 9) > 0.1 AND round(earlier_mean - later_mean, 9) > 0.1)
             OR (round(abs(later_mean - stars), 9) <= 0.1) AS INTEGER) AS hit
    FROM active
    WHERE earlier_count > 0 AND later_count > 0
),
monthly AS (
    SELECT business_id, year(d) * 12 + month(d) AS m, avg(stars) AS rating FROM usable GROUP BY ALL
),
near AS (
    SELECT h.user_id, h.hit, h.stars AS r, b.rating AS b, a.rating AS a
    FROM hits h JOIN usable u USING (review_id)
    JOIN monthly b ON b.business_id = u.business_id AND b.m = year(u.d) * 12 + month(u.d) - 1
    JOIN monthly a ON a.business_id = u.business_id AND a.m = year(u.d) * 12 + month(u.d) + 1
)
SELECT user_id,
       avg(CAST((round(r - b, 9) > 0.1 AND round(a - b, 9) > 0.1) OR (round(b - r, 9) > 0.1 AND round(b - a, 9) > 0.1)
                OR round(abs(a - r), 9) <= 0.1 AS INTEGER)) AS influence,
       avg(hit) AS neighbour_influence, count(*) AS scored_reviews
FROM near GROUP BY user_id
