-- Every trade with the latest headline of its industry.
WITH t AS (SELECT DISTINCT part, record_offset, industry FROM stock_trades),
n AS (SELECT industry, (ARRAY_AGG(headline ORDER BY record_ts DESC, part DESC, record_offset DESC))[1] AS headline
      FROM financial_news WHERE industry IS NOT NULL GROUP BY industry)
SELECT t.part, t.record_offset, t.industry, n.headline FROM t LEFT JOIN n ON t.industry = n.industry
