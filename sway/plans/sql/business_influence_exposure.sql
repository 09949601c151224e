-- Per business and year: elite share of its reviews and the mean influence of its elite authors.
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
period_means AS (
    SELECT business_id, year(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL
),
members AS (
    SELECT user_id FROM reviewers WHERE NOT coalesce(list_contains(elite, 'None'), false)
),
pairs AS (
    -- before and after means as 32-bit floats
    SELECT u.review_id, u.user_id, u.stars,
           CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b,
           CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN period_means pb ON pb.business_id = u.business_id AND pb.p = year(u.d) + (-1)
    JOIN period_means pa ON pa.business_id = u.business_id AND pa.p = year(u.d) + (1)
    WHERE u.user_id IN (SELECT user_id FROM members)
),
rules AS (
    SELECT review_id, user_id, stars, b, a,
           CAST(CASE WHEN abs(b - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE) THEN abs(a - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE)
                     ELSE (a - stars) * (b - stars) <= 0 END AS INTEGER) AS trend,
           CAST(CAST(abs(a - stars) AS FLOAT) AS DOUBLE) AS diff
    FROM pairs
),
scores AS (
    SELECT review_id, user_id, stars, b, a, trend,
           CAST(CAST(CAST(least(greatest((0.7 - diff) / 0.5, 0), 1) AS FLOAT) AS VARCHAR) AS DOUBLE) AS closeness
    FROM rules
),
scored AS (
    SELECT review_id, user_id, stars, b AS before, a AS after, trend, CAST(closeness AS DOUBLE) AS closeness,
           CAST(CAST(CAST(0.5 AS FLOAT) * CAST(trend AS FLOAT)
                + CAST(0.5 AS FLOAT) * CAST(closeness AS FLOAT) AS VARCHAR) AS DOUBLE) AS score
    FROM scores
)
,
influence AS (SELECT user_id, avg(score) AS influence FROM scored GROUP BY user_id),
authors AS (
    SELECT u.business_id, CAST(year(u.d) AS INTEGER) AS year, u.user_id, count(*) AS n
    FROM usable u GROUP BY ALL
),
flagged AS (
    SELECT a.*, coalesce(r.user_id IS NOT NULL AND NOT coalesce(list_contains(r.elite, 'None'), false), false) AS is_elite,
           i.influence
    FROM authors a
    LEFT JOIN reviewers r ON r.user_id = a.user_id
    LEFT JOIN influence i ON i.user_id = a.user_id
)
SELECT business_id, year, sum(n) AS reviews,
       sum(CASE WHEN is_elite THEN n ELSE 0 END) AS elite_reviews,
       sum(CASE WHEN is_elite THEN n ELSE 0 END) / sum(n) AS elite_share,
       sum(CASE WHEN is_elite THEN 1 ELSE 0 END) AS elite_authors,
       avg(CASE WHEN is_elite THEN influence END) AS mean_elite_influence
FROM flagged GROUP BY business_id, year
