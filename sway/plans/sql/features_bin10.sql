-- Nineteen features in ten coarse bins, five-class label.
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
       CAST(CASE WHEN r.average_stars IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.average_stars AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS average_stars,
       CAST(CASE WHEN r.compliment_cool IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_cool AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_cool,
       CAST(CASE WHEN r.compliment_cute IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_cute AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_cute,
       CAST(CASE WHEN r.compliment_funny IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_funny AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_funny,
       CAST(CASE WHEN r.compliment_hot IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_hot AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_hot,
       CAST(CASE WHEN r.compliment_list IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_list AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_list,
       CAST(CASE WHEN r.compliment_more IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_more AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_more,
       CAST(CASE WHEN r.compliment_note IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_note AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_note,
       CAST(CASE WHEN r.compliment_photos IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_photos AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_photos,
       CAST(CASE WHEN r.compliment_plain IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_plain AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_plain,
       CAST(CASE WHEN r.compliment_profile IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_profile AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_profile,
       CAST(CASE WHEN r.compliment_writer IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.compliment_writer AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS compliment_writer,
       CAST(CASE WHEN r.cool IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.cool AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS cool_per_review,
       CAST(len(r.elite) AS DOUBLE) AS elite_count,
       CAST(CASE WHEN r.fans IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.fans AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS fans,
       CAST(len(r.friends) AS DOUBLE) AS friends_count,
       CAST(CASE WHEN r.funny IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.funny AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS funny_per_review,
       CAST(CASE WHEN r.review_count IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.review_count AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS review_count,
       CAST(CASE WHEN r.useful IS NULL THEN NULL WHEN r.review_count = 0 THEN 9 ELSE CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.025 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.05 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.1 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.2 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.4 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.6 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 0.8 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 1 AS INTEGER) + CAST(CAST(r.useful AS DOUBLE) / r.review_count >= 5 AS INTEGER) END AS DOUBLE) AS useful_per_review
FROM valid v JOIN reviewers r ON r.user_id = v.user_id
WHERE v.id_field = 'eliteID' AND (CASE WHEN v.influence <= 1 THEN CAST(v.influence >= 0.1 AS INTEGER) + CAST(v.influence >= 0.2 AS INTEGER) + CAST(v.influence >= 0.3 AS INTEGER) + CAST(v.influence >= 0.4 AS INTEGER) END) IS NOT NULL
