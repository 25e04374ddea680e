-- Trades per symbol, null symbol as its own group.
WITH t AS (SELECT DISTINCT part, record_offset, symbol FROM stock_trades)
SELECT symbol, COUNT(*) AS count FROM t GROUP BY symbol
