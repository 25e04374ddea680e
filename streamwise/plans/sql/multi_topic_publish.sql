-- Every tick once per target topic.
WITH t AS (SELECT DISTINCT part, record_offset, symbol, price FROM ticker_ticks)
SELECT 'stock-ticker-table' AS topic, part, record_offset, symbol, price FROM t
UNION ALL
SELECT 'stock-ticker-stream' AS topic, part, record_offset, symbol, price FROM t
