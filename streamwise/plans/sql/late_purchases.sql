-- Purchases without a purchase time, or landed more than one day after it.
WITH p AS (SELECT DISTINCT part, record_offset, customer_id, purchase_date, record_ts FROM store_purchases),
l AS (SELECT *, epoch_us(record_ts) - epoch_us(purchase_date) AS lag_us FROM p)
SELECT part, record_offset, customer_id, purchase_date, record_ts,
       CAST(floor(lag_us / 1000000) AS BIGINT) AS lag_seconds,
       CASE WHEN purchase_date IS NULL THEN 'no_time' ELSE 'late' END AS reason
FROM l WHERE purchase_date IS NULL OR lag_us > 86400000000
