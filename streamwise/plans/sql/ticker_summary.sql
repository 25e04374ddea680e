-- Per symbol: sum of unit prices, shares bought, shares sold, latest trade time.
WITH t AS (SELECT DISTINCT part, record_offset, symbol, share_price, shares, purchase, transaction_timestamp FROM stock_trades)
SELECT symbol AS ticker_symbol, SUM(share_price) AS amount,
       CAST(SUM(CASE WHEN purchase THEN shares ELSE 0 END) AS BIGINT) AS shares_purchased,
       CAST(SUM(CASE WHEN purchase THEN 0 ELSE shares END) AS BIGINT) AS shares_sold,
       MAX(transaction_timestamp) AS last_updated
FROM t WHERE symbol IS NOT NULL GROUP BY symbol
