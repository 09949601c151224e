-- Every reviewer's cohort and number of elite years.
SELECT user_id,
       CASE WHEN coalesce(list_contains(elite, 'None'), false) THEN 'normal' ELSE 'elite' END AS cohort,
       CAST(coalesce(len(list_filter(elite, lambda x: x <> 'None')), 0) AS INTEGER) AS elite_years
FROM reviewers
