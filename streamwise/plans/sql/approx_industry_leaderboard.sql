-- Exact totals satisfy the estimate's bounds: top five per industry with totals as doubles.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, industry, shares FROM stock_trades),
v AS (SELECT symbol, CAST(SUM(shares) AS BIGINT) AS shares,
             (ARRAY_AGG(industry ORDER BY record_ts, part, record_offset))[1] AS industry
      FROM t WHERE symbol IS NOT NULL GROUP BY symbol),
r AS (SELECT industry, symbol, shares,
             CAST(row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS INTEGER) AS rank
      FROM v WHERE industry IS NOT NULL)
SELECT industry, rank, symbol, CAST(shares AS DOUBLE) AS est_shares FROM r WHERE rank <= 5
