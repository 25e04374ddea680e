-- Each trade's event time: its own timestamp, else the broker time.
SELECT DISTINCT part, record_offset, COALESCE(transaction_timestamp, record_ts) AS event_time FROM stock_trades
