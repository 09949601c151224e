-- Check-ins per business, weekday and hour.
WITH valid AS (
    SELECT DISTINCT value FROM checkin_lines
    WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value, '$.business_id') = 'VARCHAR' AND json_type(value, '$.time') = 'OBJECT' END
),
entries AS (
    SELECT value ->> '$.business_id' AS business_id, value -> '$.time' AS times, unnest(json_keys(value, '$.time')) AS name FROM valid
)
SELECT business_id, name[1:3] AS weekday, CAST(name[5:] AS INTEGER) AS hour, CAST(sum(CAST(json_extract(times, '$."' || name || '"') AS BIGINT)) AS BIGINT) AS checkins
FROM entries
WHERE business_id <> '' AND regexp_full_match(name, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([0-9]|[01][0-9]|2[0-3])')
  AND json_type(times, '$."' || name || '"') = 'UBIGINT' AND CAST(json_extract(times, '$."' || name || '"') AS BIGINT) > 0
GROUP BY ALL
