-- Per symbol and UTC hour, the clicks' links and the trades, each in event-time order.
WITH c AS (SELECT DISTINCT part, record_offset, symbol, link, "timestamp" AS ts FROM click_events),
cv AS (SELECT symbol, part, record_offset, link,
              timezone('UTC', make_timestamp(ts.seconds * 1000000 + CAST(floor(ts.nanos / 1000) AS BIGINT))) AS et
       FROM c WHERE ts IS NOT NULL AND ts.seconds IS NOT NULL AND ts.nanos IS NOT NULL
                AND ts.nanos BETWEEN 0 AND 999999999 AND symbol IS NOT NULL),
t AS (SELECT DISTINCT part, record_offset, symbol, shares, share_price, COALESCE(transaction_timestamp, record_ts) AS et
      FROM stock_trades WHERE symbol IS NOT NULL),
ca AS (SELECT symbol, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', et))) AS w,
              list(link ORDER BY et, part, record_offset) AS clicks FROM cv GROUP BY ALL),
ta AS (SELECT symbol, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', et))) AS w,
              list({'part': part, 'record_offset': record_offset, 'shares': shares, 'share_price': share_price}
                   ORDER BY et, part, record_offset) AS trades FROM t GROUP BY ALL)
SELECT COALESCE(ca.symbol, ta.symbol) AS symbol, COALESCE(ca.w, ta.w) AS window_start,
       COALESCE(ca.clicks, CAST([] AS VARCHAR[])) AS clicks,
       COALESCE(ta.trades, CAST([] AS STRUCT(part INTEGER, record_offset BIGINT, shares INTEGER, share_price DOUBLE)[])) AS trades
FROM ca FULL OUTER JOIN ta ON ca.symbol = ta.symbol AND ca.w = ta.w
