-- Size, mean and spread of influence per cohort and grain, over every reviewer.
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
    -- keyed by year or by month index, which is far larger than any year
    SELECT business_id, year(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL
    UNION ALL
    SELECT business_id, year(d) * 12 + month(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL
),
pairs AS (
    -- before and after means as 32-bit floats
    SELECT 'yearly' AS grain, u.review_id, u.user_id, u.stars, CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b, CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN period_means pb ON pb.business_id = u.business_id AND pb.p = year(u.d) + (-1)
    JOIN period_means pa ON pa.business_id = u.business_id AND pa.p = year(u.d) + (1)
    UNION ALL
    SELECT 'monthly_as_coded' AS grain, u.review_id, u.user_id, u.stars, CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b, CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN period_means pb ON pb.business_id = u.business_id AND pb.p = (year(u.d) * 12 + month(u.d)) + (1)
    JOIN period_means pa ON pa.business_id = u.business_id AND pa.p = (year(u.d) * 12 + month(u.d)) + (-1)
    UNION ALL
    SELECT 'monthly_chronological' AS grain, u.review_id, u.user_id, u.stars, CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b, CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN period_means pb ON pb.business_id = u.business_id AND pb.p = (year(u.d) * 12 + month(u.d)) + (-1)
    JOIN period_means pa ON pa.business_id = u.business_id AND pa.p = (year(u.d) * 12 + month(u.d)) + (1)
),
rules AS (
    SELECT review_id, user_id, stars, grain, b, a,
           CAST(CASE WHEN abs(b - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE) THEN abs(a - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE)
                     ELSE (a - stars) * (b - stars) <= 0 END AS INTEGER) AS trend,
           CAST(CAST(abs(a - stars) AS FLOAT) AS DOUBLE) AS diff
    FROM pairs
),
scores AS (
    SELECT review_id, user_id, stars, grain, b, a, trend,
           CAST(CAST(CAST(least(greatest((0.7 - diff) / 0.5, 0), 1) AS FLOAT) AS VARCHAR) AS DOUBLE) AS closeness
    FROM rules
),
scored AS (
    SELECT review_id, user_id, grain, stars, b AS before, a AS after, trend, CAST(closeness AS DOUBLE) AS closeness,
           CAST(CAST(CAST(0.5 AS FLOAT) * CAST(trend AS FLOAT)
                + CAST(0.5 AS FLOAT) * CAST(closeness AS FLOAT) AS VARCHAR) AS DOUBLE) AS score
    FROM scores
),
influence AS (
    SELECT CASE WHEN coalesce(list_contains(r.elite, 'None'), false) THEN 'normal' ELSE 'elite' END AS cohort, grain, user_id, avg(score) AS influence, count(*) AS n FROM scored JOIN reviewers r USING (user_id) GROUP BY ALL
)
SELECT c.cohort, g.grain, count(user_id) AS users, avg(influence) AS mean_influence, stddev_samp(influence) AS influence_stddev,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS scored_reviews
FROM (VALUES ('elite'), ('normal')) c(cohort) CROSS JOIN (VALUES ('yearly'), ('monthly_as_coded'), ('monthly_chronological')) g(grain)
LEFT JOIN influence i ON i.cohort = c.cohort AND i.grain = g.grain
GROUP BY ALL
