-- Distinct review rows that no influence job may use, with the first reason.
WITH rows AS (SELECT DISTINCT * FROM reviews)
SELECT review_id, ingested_at,
       CASE WHEN EXISTS (SELECT 1 FROM reviews x WHERE x.review_id = r.review_id AND x.ingested_at > r.ingested_at)
                THEN 'superseded'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN business_id IS NULL THEN 'missing_business'
            WHEN stars IS NULL THEN 'missing_stars'
            WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
       END AS reason
FROM rows r
WHERE reason IS NOT NULL
