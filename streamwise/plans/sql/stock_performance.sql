-- Per trade: current values, 20-trade averages, differentials against the 20 trades before, look-back series.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, share_price, shares FROM stock_trades WHERE symbol IS NOT NULL),
w AS (SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset) AS n,
        AVG(share_price) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ap,
        AVG(CAST(shares AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS av,
        AVG(share_price) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pp,
        AVG(CAST(shares AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS pv,
        LIST(share_price) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS lp,
        LIST(CAST(shares AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY record_ts, part, record_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS lv
      FROM t)
SELECT part, record_offset, symbol, share_price AS current_price, shares AS current_share_volume,
       CASE WHEN n > 20 THEN (share_price / NULLIF(pp, 0) - 1) * 100 ELSE 0.0 END AS price_differential,
       CASE WHEN n > 20 THEN (CAST(shares AS DOUBLE) / NULLIF(pv, 0) - 1) * 100 ELSE 0.0 END AS share_differential,
       CASE WHEN n >= 20 THEN ap END AS current_average_price,
       CASE WHEN n >= 20 THEN av END AS current_average_volume,
       lp AS share_price_lookback, lv AS share_volume_lookback
FROM w
