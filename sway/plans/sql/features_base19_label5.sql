-- Nineteen profile features with the five-class label.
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
SELECT DISTINCT v.user_id, CAST((CASE WHEN v.influence <= 1 THEN CAST(v.influence >= 0.1 AS INTEGER) + CAST(v.influence >= 0.2 AS INTEGER) + CAST(v.influence >= 0.3 AS INTEGER) + CAST(v.influence >= 0.4 AS INTEGER) END) AS DOUBLE) AS label,
       CAST(r.average_stars AS DOUBLE) AS average_stars,
       CAST(r.compliment_cool AS DOUBLE) AS compliment_cool,
       CAST(r.compliment_cute AS DOUBLE) AS compliment_cute,
       CAST(r.compliment_funny AS DOUBLE) AS compliment_funny,
       CAST(r.compliment_hot AS DOUBLE) AS compliment_hot,
       CAST(r.compliment_list AS DOUBLE) AS compliment_list,
       CAST(r.compliment_more AS DOUBLE) AS compliment_more,
       CAST(r.compliment_note AS DOUBLE) AS compliment_note,
       CAST(r.compliment_photos AS DOUBLE) AS compliment_photos,
       CAST(r.compliment_plain AS DOUBLE) AS compliment_plain,
       CAST(r.compliment_profile AS DOUBLE) AS compliment_profile,
       CAST(r.compliment_writer AS DOUBLE) AS compliment_writer,
       CAST(r.cool AS DOUBLE) / NULLIF(r.review_count, 0) AS cool_per_review,
       CAST(len(r.elite) AS DOUBLE) AS elite_count,
       CAST(r.fans AS DOUBLE) AS fans,
       CAST(len(r.friends) AS DOUBLE) AS friends_count,
       CAST(r.funny AS DOUBLE) / NULLIF(r.review_count, 0) AS funny_per_review,
       CAST(r.review_count AS DOUBLE) AS review_count,
       CAST(r.useful AS DOUBLE) / NULLIF(r.review_count, 0) AS useful_per_review
FROM valid v JOIN reviewers r ON r.user_id = v.user_id
WHERE v.id_field = 'eliteID' AND (CASE WHEN v.influence <= 1 THEN CAST(v.influence >= 0.1 AS INTEGER) + CAST(v.influence >= 0.2 AS INTEGER) + CAST(v.influence >= 0.3 AS INTEGER) + CAST(v.influence >= 0.4 AS INTEGER) END) IS NOT NULL
