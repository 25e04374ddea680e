-- Purchases decoded from the raw transactions topic; undecodable records left out.
WITH r AS (SELECT DISTINCT part, record_offset, record_key, record_value FROM topic_log
           WHERE topic = 'transactions' AND record_value IS NOT NULL),
d AS (SELECT *, json_valid(record_value) AND json_type(record_value) = 'OBJECT' AS ok FROM r),
f AS (SELECT part, record_offset, record_key,
             record_value ->> '$.firstName' AS first_name, record_value ->> '$.lastName' AS last_name,
             record_value ->> '$.customerId' AS customer_id, record_value ->> '$.creditCardNumber' AS credit_card_number,
             record_value ->> '$.itemPurchased' AS item_purchased, record_value ->> '$.department' AS department,
             record_value ->> '$.employeeId' AS employee_id, record_value ->> '$.quantity' AS q,
             record_value ->> '$.price' AS pr, record_value ->> '$.purchaseDate' AS dt,
             record_value ->> '$.zipCode' AS zip_code, record_value ->> '$.storeId' AS store_id
      FROM d WHERE ok),
v AS (SELECT *, TRY_CAST(q AS DOUBLE) AS qd, TRY_CAST(pr AS DOUBLE) AS pd,
             timezone('UTC', try_strptime(dt, '%b %-d, %Y %-I:%M:%S %p')) AS pdt FROM f)
SELECT part, record_offset, record_key, first_name, last_name, customer_id, credit_card_number, item_purchased, department,
       employee_id, CAST(COALESCE(qd, 0) AS INTEGER) AS quantity, COALESCE(pd, 0.0) AS price, pdt AS purchase_date,
       zip_code, store_id
FROM v
WHERE (q IS NULL OR (qd IS NOT NULL AND qd = floor(qd) AND qd BETWEEN -2147483648 AND 2147483647))
  AND (pr IS NULL OR pd IS NOT NULL)
  AND (dt IS NULL OR pdt IS NOT NULL)
