-- Shares traded in a news item's industry in the hour before and the hour after it.
WITH n AS (SELECT DISTINCT part, record_offset, record_ts, industry, headline FROM financial_news WHERE industry IS NOT NULL),
t AS (SELECT DISTINCT part, record_offset, industry, shares, COALESCE(transaction_timestamp, record_ts) AS at FROM stock_trades)
SELECT n.part, n.record_offset, n.industry, n.headline,
       CAST(COALESCE(SUM(t.shares) FILTER (t.at < n.record_ts), 0) AS BIGINT) AS shares_before,
       CAST(COALESCE(SUM(t.shares) FILTER (t.at >= n.record_ts), 0) AS BIGINT) AS shares_after
FROM n LEFT JOIN t ON t.industry = n.industry AND t.at >= n.record_ts - INTERVAL 1 HOUR AND t.at < n.record_ts + INTERVAL 1 HOUR
GROUP BY n.part, n.record_offset, n.industry, n.headline
