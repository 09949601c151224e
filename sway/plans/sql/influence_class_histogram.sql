-- Loaded influence scores per id field and five-class label.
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
SELECT id_field, (CASE WHEN influence <= 1 THEN CAST(influence >= 0.1 AS INTEGER) + CAST(influence >= 0.2 AS INTEGER) + CAST(influence >= 0.3 AS INTEGER) + CAST(influence >= 0.4 AS INTEGER) END) AS label, count(*) AS scores
FROM valid WHERE influence <= 1
GROUP BY ALL
