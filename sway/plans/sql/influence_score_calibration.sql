-- The hand-off file's elite scores against the recomputed yearly influence, per five-class label.
WITH objects AS (
    SELECT value FROM influence_lines
    WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
),
fields AS (
    SELECT json_extract_string(value, '$.eliteID') AS elite_id,
           json_extract_string(value, '$.normalId') AS normal_id,
           json_extract_string(value, '$.influence') AS raw
    FROM objects
),
valid AS (
    SELECT DISTINCT
           CASE WHEN coalesce(elite_id, '') <> '' THEN elite_id ELSE normal_id END AS user_id,
           CASE WHEN coalesce(elite_id, '') <> '' THEN 'eliteID' ELSE 'normalId' END AS id_field,
           CAST(raw AS DOUBLE) AS influence
    FROM fields
    WHERE (coalesce(elite_id, '') <> '' OR coalesce(normal_id, '') <> '')
      AND regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
latest AS (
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
    SELECT u.review_id, u.user_id, u.stars, strftime(u.d, '%Y') AS yr,
           CAST(CAST(pb.rating AS FLOAT) AS DOUBLE) AS b,
           CAST(CAST(pa.rating AS FLOAT) AS DOUBLE) AS a
    FROM usable u
    JOIN period_means pb ON pb.business_id = u.business_id AND pb.p = year(u.d) + (-1)
    JOIN period_means pa ON pa.business_id = u.business_id AND pa.p = year(u.d) + (1)
    WHERE u.user_id IN (SELECT user_id FROM members)
),
rules AS (
    SELECT review_id, user_id, stars, yr, b, a,
           CAST(CASE WHEN abs(b - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE) THEN abs(a - stars) < CAST(CAST(0.2 AS FLOAT) AS DOUBLE)
                     ELSE (a - stars) * (b - stars) <= 0 END AS INTEGER) AS trend,
           CAST(CAST(abs(a - stars) AS FLOAT) AS DOUBLE) AS diff
    FROM pairs
),
scores AS (
    SELECT review_id, user_id, stars, yr, b, a, trend,
           CAST(CAST(CAST(least(greatest((0.7 - diff) / 0.5, 0), 1) AS FLOAT) AS VARCHAR) AS DOUBLE) AS closeness
    FROM rules
),
scored AS (
    SELECT review_id, user_id, yr, stars, b AS before, a AS after, trend, CAST(closeness AS DOUBLE) AS closeness,
           CAST(CAST(CAST(0.5 AS FLOAT) * CAST(trend AS FLOAT)
                + CAST(0.5 AS FLOAT) * CAST(closeness AS FLOAT) AS VARCHAR) AS DOUBLE) AS score
    FROM scores
)
,
recomputed AS (SELECT user_id, avg(score) AS influence FROM scored GROUP BY user_id),
loaded AS (
    SELECT user_id, influence,
           CAST(influence >= 0.1 AS INTEGER) + CAST(influence >= 0.2 AS INTEGER)
           + CAST(influence >= 0.3 AS INTEGER) + CAST(influence >= 0.4 AS INTEGER) AS label
    FROM valid WHERE id_field = 'eliteID' AND influence <= 1
)
SELECT l.label, count(*) AS users, avg(l.influence) AS mean_loaded, avg(c.influence) AS mean_recomputed
FROM (SELECT user_id, label, avg(influence) AS influence FROM loaded GROUP BY ALL) l JOIN recomputed c ON c.user_id = l.user_id
GROUP BY l.label
