-- Spans of time in which one ticker price stood.
WITH m AS (SELECT symbol, record_ts, ARG_MAX(price, (part, record_offset)) AS price FROM ticker_ticks WHERE symbol IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM m QUALIFY price IS DISTINCT FROM LAG(price) OVER (PARTITION BY symbol ORDER BY record_ts))
SELECT symbol, price, record_ts AS valid_from, LEAD(record_ts) OVER (PARTITION BY symbol ORDER BY record_ts) AS valid_to FROM c
