-- Per trade: percent difference of price and volume from the means of the 20 trades before it.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, share_price, shares FROM stock_trades WHERE symbol IS NOT NULL),
w AS (SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset) AS n,
        AVG(share_price) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pp,
        AVG(CAST(shares AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pv
      FROM t)
SELECT part, record_offset, symbol,
       CASE WHEN n > 20 THEN (share_price / NULLIF(pp, 0) - 1) * 100 ELSE 0.0 END AS price_differential,
       CASE WHEN n > 20 THEN (CAST(shares AS DOUBLE) / NULLIF(pv, 0) - 1) * 100 ELSE 0.0 END AS share_differential
FROM w
