-- Each usable review with its business's mean in the adjacent years and months.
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
years AS (SELECT business_id, year(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL),
months AS (SELECT business_id, year(d) * 12 + month(d) AS p, avg(stars) AS rating FROM usable GROUP BY ALL)
SELECT u.review_id, u.business_id, CAST(year(u.d) AS INTEGER) AS year,
       CAST(year(u.d) * 12 + month(u.d) AS INTEGER) AS month_index,
       py.rating AS prev_year_rating, ny.rating AS next_year_rating,
       pm.rating AS prev_month_rating, nm.rating AS next_month_rating
FROM usable u
LEFT JOIN years py ON py.business_id = u.business_id AND py.p = year(u.d) - 1
LEFT JOIN years ny ON ny.business_id = u.business_id AND ny.p = year(u.d) + 1
LEFT JOIN months pm ON pm.business_id = u.business_id AND pm.p = year(u.d) * 12 + month(u.d) - 1
LEFT JOIN months nm ON nm.business_id = u.business_id AND nm.p = year(u.d) * 12 + month(u.d) + 1
