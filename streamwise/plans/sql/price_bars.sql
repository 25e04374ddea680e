-- Price bars of five minutes per symbol.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, shares, share_price, COALESCE(transaction_timestamp, record_ts) AS event_at
           FROM stock_trades WHERE symbol IS NOT NULL)
SELECT symbol, TIME_BUCKET(INTERVAL 5 MINUTE, event_at) AS bar_start,
       ARG_MIN(share_price, (event_at, record_ts, part, record_offset)) AS open_price, MAX(share_price) AS high_price,
       MIN(share_price) AS low_price, ARG_MAX(share_price, (event_at, record_ts, part, record_offset)) AS close_price,
       CAST(SUM(shares) AS BIGINT) AS shares, CASE WHEN SUM(shares) <> 0 THEN SUM(share_price * shares) / SUM(shares) END AS average_price,
       COUNT(*) AS trades
FROM t GROUP BY symbol, bar_start
