-- Trades per symbol and UTC hour of event time (trade time, else broker time).
WITH t AS (SELECT DISTINCT part, record_offset, symbol, COALESCE(transaction_timestamp, record_ts) AS et FROM stock_trades)
SELECT symbol, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', et))) AS window_start, COUNT(*) AS count
FROM t WHERE symbol IS NOT NULL GROUP BY ALL
