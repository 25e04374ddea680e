-- Every trade with the symbol's last tick stored at or before the trade's event time.
WITH t AS (SELECT DISTINCT part, record_offset, symbol, COALESCE(transaction_timestamp, record_ts) AS event_time, share_price FROM stock_trades),
q AS (SELECT symbol, record_ts, ARG_MAX(price, (part, record_offset)) AS price FROM ticker_ticks WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT t.part, t.record_offset, t.symbol, t.event_time, t.share_price, q.price AS quote_price, q.record_ts AS quote_ts,
       CASE WHEN q.price <> 0 THEN (t.share_price / q.price - 1) * 100 END AS deviation_pct
FROM t ASOF LEFT JOIN q ON t.symbol = q.symbol AND t.event_time >= q.record_ts
