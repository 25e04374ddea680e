-- Trades decoded from the raw stock-transactions topic; undecodable records left out.
WITH r AS (SELECT DISTINCT part, record_offset, record_key, record_value FROM topic_log
           WHERE topic = 'stock-transactions' AND record_value IS NOT NULL),
d AS (SELECT *, json_valid(record_value) AND json_type(record_value) = 'OBJECT' AS ok FROM r),
f AS (SELECT part, record_offset, record_key,
             record_value ->> '$.symbol' AS symbol, record_value ->> '$.sector' AS sector,
             record_value ->> '$.industry' AS industry, record_value ->> '$.customerId' AS customer_id,
             record_value ->> '$.shares' AS s, record_value ->> '$.sharePrice' AS sp,
             record_value ->> '$.transactionTimestamp' AS dt, lower(record_value ->> '$.purchase') AS b
      FROM d WHERE ok),
v AS (SELECT *, TRY_CAST(s AS DOUBLE) AS sd, TRY_CAST(sp AS DOUBLE) AS spd,
             timezone('UTC', try_strptime(dt, '%b %-d, %Y %-I:%M:%S %p')) AS tdt FROM f)
SELECT part, record_offset, record_key, symbol, sector, industry, CAST(COALESCE(sd, 0) AS INTEGER) AS shares,
       COALESCE(spd, 0.0) AS share_price, customer_id, tdt AS transaction_timestamp, COALESCE(b = 'true', false) AS purchase
FROM v
WHERE (s IS NULL OR (sd IS NOT NULL AND sd = floor(sd) AND sd BETWEEN -2147483648 AND 2147483647))
  AND (sp IS NULL OR spd IS NOT NULL)
  AND (dt IS NULL OR tdt IS NOT NULL)
  AND (b IS NULL OR b IN ('true', 'false'))
