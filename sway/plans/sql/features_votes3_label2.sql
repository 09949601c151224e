-- Three vote-per-review features with the binary label.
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
)
SELECT DISTINCT v.user_id, CAST(CAST(v.influence >= 0.5 AS INTEGER) AS DOUBLE) AS label,
       CAST(r.cool AS DOUBLE) / NULLIF(r.review_count, 0) AS cool_per_review,
       CAST(r.funny AS DOUBLE) / NULLIF(r.review_count, 0) AS funny_per_review,
       CAST(r.useful AS DOUBLE) / NULLIF(r.review_count, 0) AS useful_per_review
FROM valid v JOIN reviewers r ON r.user_id = v.user_id
WHERE v.id_field = 'eliteID' AND CAST(v.influence >= 0.5 AS INTEGER) IS NOT NULL
