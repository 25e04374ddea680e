-- Unbroken runs of offsets that no record of a feed and partition has.
WITH r AS (SELECT 'store_purchases' AS feed, part, record_offset FROM store_purchases
  UNION ALL SELECT 'stock_trades' AS feed, part, record_offset FROM stock_trades
  UNION ALL SELECT 'ticker_ticks' AS feed, part, record_offset FROM ticker_ticks
  UNION ALL SELECT 'click_events' AS feed, part, record_offset FROM click_events
  UNION ALL SELECT 'financial_news' AS feed, part, record_offset FROM financial_news
  UNION ALL SELECT 'customer_names' AS feed, part, record_offset FROM customer_names
  UNION ALL SELECT 'beer_orders' AS feed, part, record_offset FROM beer_orders
  UNION ALL SELECT 'ledger_changes' AS feed, part, record_offset FROM ledger_changes
  UNION ALL SELECT 'topic_log/' || topic, part, record_offset FROM topic_log),
n AS (SELECT feed, part, record_offset, LEAD(record_offset) OVER (PARTITION BY feed, part ORDER BY record_offset) AS following
      FROM (SELECT DISTINCT * FROM r))
SELECT feed, part, record_offset + 1 AS first_missing, following - 1 AS last_missing FROM n WHERE following > record_offset + 1
