-- Text leaderboard of the top five symbols per industry.
WITH t AS (SELECT DISTINCT part, record_offset, record_ts, symbol, industry, shares FROM stock_trades),
v AS (SELECT symbol, CAST(SUM(shares) AS BIGINT) AS shares,
             (ARRAY_AGG(industry ORDER BY record_ts, part, record_offset))[1] AS industry
      FROM t WHERE symbol IS NOT NULL GROUP BY symbol),
r AS (SELECT industry, symbol, shares,
             row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol) AS rank
      FROM v WHERE industry IS NOT NULL)
SELECT industry,
       string_agg(CAST(rank AS VARCHAR) || ')' || symbol || ':' || format('{:,}', shares) || ' ', '' ORDER BY rank) AS leaderboard
FROM r WHERE rank <= 5 GROUP BY industry
