-- Correlation of the hourly returns of every two symbols.
WITH k AS (SELECT symbol, record_ts, ARG_MAX(price, (part, record_offset)) AS price FROM ticker_ticks WHERE symbol IS NOT NULL GROUP BY ALL),
h AS (SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('hour', MIN(record_ts)), DATE_TRUNC('hour', MAX(record_ts)), INTERVAL 1 HOUR)) AS hour FROM ticker_ticks),
g AS (SELECT symbol, hour FROM (SELECT DISTINCT symbol FROM k), h),
p AS (SELECT g.symbol, g.hour, k.price FROM g ASOF JOIN k ON g.symbol = k.symbol AND g.hour >= k.record_ts),
r AS (SELECT b.symbol, b.hour, b.price / a.price - 1 AS change FROM p AS a JOIN p AS b ON a.symbol = b.symbol AND b.hour = a.hour + INTERVAL 1 HOUR
      WHERE a.price <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, COUNT(*) AS hours,
       CASE WHEN MIN(a.change) < MAX(a.change) AND MIN(b.change) < MAX(b.change) THEN CORR(a.change, b.change) END AS correlation
FROM r AS a JOIN r AS b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol
