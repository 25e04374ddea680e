-- Purchases and sales of one customer and symbol whose numbered shares overlap.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, customer_id, symbol, shares, share_price, purchase,
                  COALESCE(transaction_timestamp, record_ts) AS event_at
           FROM stock_trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL AND shares > 0),
s AS (SELECT *, CAST(SUM(shares) OVER (PARTITION BY customer_id, symbol, purchase ORDER BY event_at, record_ts, part, record_offset
                                       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS upto FROM t),
m AS (SELECT b.part AS buy_part, b.record_offset AS buy_offset, s.part AS sell_part, s.record_offset AS sell_offset, b.customer_id, b.symbol,
             LEAST(b.upto, s.upto) - GREATEST(b.upto - b.shares, s.upto - s.shares) AS shares, GREATEST(b.event_at, s.event_at) AS closed_at,
             b.share_price AS buy_price, s.share_price AS sell_price
      FROM s AS b JOIN s ON b.purchase AND NOT s.purchase AND b.customer_id = s.customer_id AND b.symbol = s.symbol
        AND b.upto > s.upto - s.shares AND s.upto > b.upto - b.shares)
SELECT buy_part, buy_offset, sell_part, sell_offset, customer_id, symbol, shares, closed_at,
       shares * buy_price AS cost, shares * sell_price AS proceeds, shares * sell_price - shares * buy_price AS gain
FROM m
