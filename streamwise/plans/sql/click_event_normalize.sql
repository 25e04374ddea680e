-- Valid clicks with their seconds-and-nanos time as a timestamp.
WITH c AS (SELECT DISTINCT part, record_offset, symbol, link, "timestamp" AS ts FROM click_events)
SELECT part, record_offset, symbol, link,
       timezone('UTC', make_timestamp(ts.seconds * 1000000 + CAST(floor(ts.nanos / 1000) AS BIGINT))) AS event_time
FROM c
WHERE ts IS NOT NULL AND ts.seconds IS NOT NULL AND ts.nanos IS NOT NULL AND ts.nanos BETWEEN 0 AND 999999999
