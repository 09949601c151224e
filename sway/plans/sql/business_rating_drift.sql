-- Yearly mean per business with the previous year's mean and the difference.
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
years AS (
    SELECT business_id, CAST(year(d) AS INTEGER) AS year, avg(stars) AS rating, count(*) AS reviews
    FROM usable GROUP BY ALL
)
SELECT y.business_id, y.year, y.rating, p.rating AS previous_rating, y.rating - p.rating AS drift, y.reviews
FROM years y LEFT JOIN years p ON p.business_id = y.business_id AND p.year = y.year - 1
