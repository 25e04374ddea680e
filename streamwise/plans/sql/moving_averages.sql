-- Per trade: mean price and volume of the symbol's last 20 trades including it.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, share_price, shares FROM stock_trades WHERE symbol IS NOT NULL),
w AS (SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset) AS n,
        AVG(share_price) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
        AVG(CAST(shares AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av
      FROM t)
SELECT part, record_offset, symbol, CASE WHEN n >= 20 THEN ap END AS avg_price, CASE WHEN n >= 20 THEN av END AS avg_volume FROM w
