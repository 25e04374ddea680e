-- Each symbol's last tick price and broker time in arrival order.
WITH l AS (SELECT symbol, (ARRAY_AGG({'price': price, 'record_ts': record_ts} ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS v
           FROM ticker_ticks WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, v.price AS price, v.record_ts AS record_ts FROM l
