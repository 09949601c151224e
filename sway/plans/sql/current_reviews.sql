-- Each review in its latest delivered version.
SELECT DISTINCT r.*
FROM reviews r
WHERE r.ingested_at = (SELECT max(x.ingested_at) FROM reviews x WHERE x.review_id = r.review_id)
