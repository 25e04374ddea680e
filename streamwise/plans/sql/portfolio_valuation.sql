-- Shares held, money paid and received, and worth at the latest tick, per customer and symbol.
WITH t AS (SELECT DISTINCT part, record_offset, customer_id, symbol, shares, share_price, purchase FROM stock_trades
           WHERE customer_id IS NOT NULL AND symbol IS NOT NULL),
h AS (SELECT customer_id, symbol,
             CAST(SUM(CASE WHEN purchase THEN shares ELSE -CAST(shares AS BIGINT) END) AS BIGINT) AS shares_held,
             SUM(CASE WHEN purchase THEN share_price * shares ELSE 0.0 END) AS paid,
             SUM(CASE WHEN purchase THEN 0.0 ELSE share_price * shares END) AS received
      FROM t GROUP BY customer_id, symbol),
p AS (SELECT symbol, (ARRAY_AGG(price ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS last_price
      FROM ticker_ticks WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT h.customer_id, h.symbol, h.shares_held, h.paid, h.received, p.last_price,
       h.shares_held * p.last_price AS market_value, h.shares_held * p.last_price + h.received - h.paid AS profit
FROM h LEFT JOIN p ON h.symbol = p.symbol
