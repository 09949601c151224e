-- Reviewers and mean yearly influence of the elite and the capped never-elite cohorts.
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
yr AS (
    SELECT business_id, year(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL
),
elite_members AS (
    SELECT user_id FROM reviewers WHERE NOT coalesce(list_contains(elite, 'None'), false)
),
e_pairs AS (
    -- before and after means as 32-bit floats
    SELECT u.review_id, u.user_id, u.stars,
           CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b,
           CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN yr pb ON pb.business_id = u.business_id AND pb.p = year(u.d) + (-1)
    JOIN yr pa ON pa.business_id = u.business_id AND pa.p = year(u.d) + (1)
    WHERE u.user_id IN (SELECT user_id FROM elite_members)
),
e_rules AS (
    SELECT review_id, user_id, stars, b, a,
           CAST(CASE WHEN abs(b - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE) THEN abs(a - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE)
                     ELSE (a - stars) * (b - stars) <= 0 END AS INTEGER) AS trend,
           CAST(CAST(abs(a - stars) AS FLOAT) AS DOUBLE) AS diff
    FROM e_pairs
),
e_scores AS (
    SELECT review_id, user_id, stars, b, a, trend,
           CAST(CAST(CAST(least(greatest((0.7 - diff) / 0.5, 0), 1) AS FLOAT) AS VARCHAR) AS DOUBLE) AS closeness
    FROM e_rules
),
e_scored AS (
    SELECT review_id, user_id, stars, b AS before, a AS after, trend, CAST(closeness AS DOUBLE) AS closeness,
           CAST(CAST(CAST(0.5 AS FLOAT) * CAST(trend AS FLOAT)
                + CAST(0.5 AS FLOAT) * CAST(closeness AS FLOAT) AS VARCHAR) AS DOUBLE) AS score
    FROM e_scores
),
normal_members AS (
    SELECT user_id FROM reviewers WHERE coalesce(list_contains(elite, 'None'), false) ORDER BY user_id LIMIT 47343
),
n_pairs AS (
    -- before and after means as 32-bit floats
    SELECT u.review_id, u.user_id, u.stars,
           CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b,
           CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN yr pb ON pb.business_id = u.business_id AND pb.p = year(u.d) + (-1)
    JOIN yr pa ON pa.business_id = u.business_id AND pa.p = year(u.d) + (1)
    WHERE u.user_id IN (SELECT user_id FROM normal_members)
),
n_rules AS (
    SELECT review_id, user_id, stars, b, a,
           CAST(CASE WHEN abs(b - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE) THEN abs(a - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE)
                     ELSE (a - stars) * (b - stars) <= 0 END AS INTEGER) AS trend,
           CAST(CAST(abs(a - stars) AS FLOAT) AS DOUBLE) AS diff
    FROM n_pairs
),
n_scores AS (
    SELECT review_id, user_id, stars, b, a, trend,
           CAST(CAST(CAST(least(greatest((0.7 - diff) / 0.5, 0), 1) AS FLOAT) AS VARCHAR) AS DOUBLE) AS closeness
    FROM n_rules
),
n_scored AS (
    SELECT review_id, user_id, stars, b AS before, a AS after, trend, CAST(closeness AS DOUBLE) AS closeness,
           CAST(CAST(CAST(0.5 AS FLOAT) * CAST(trend AS FLOAT)
                + CAST(0.5 AS FLOAT) * CAST(closeness AS FLOAT) AS VARCHAR) AS DOUBLE) AS score
    FROM n_scores
),
per_user AS (
    SELECT 'elite' AS cohort, user_id, avg(score) AS influence, count(*) AS n FROM e_scored GROUP BY user_id
    UNION ALL
    SELECT 'normal' AS cohort, user_id, avg(score) AS influence, count(*) AS n FROM n_scored GROUP BY user_id
),
cohorts(cohort) AS (VALUES ('elite'), ('normal'))
SELECT c.cohort, count(p.user_id) AS users, avg(p.influence) AS mean_influence,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS scored_reviews
FROM cohorts c LEFT JOIN per_user p ON p.cohort = c.cohort
GROUP BY c.cohort
