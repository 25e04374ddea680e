-- Trades whose last state in the change feed is not that of the ledger.
WITH f AS (SELECT DISTINCT ON (txn_id) * FROM ledger_changes ORDER BY txn_id, record_ts DESC, part DESC, record_offset DESC),
b AS (SELECT COALESCE(l.txn_id, f.txn_id) AS txn_id,
             CASE WHEN f.txn_id IS NULL THEN 'lost' WHEN l.txn_id IS NULL THEN 'unknown' ELSE 'outdated' END AS status,
             LIST_FILTER([CASE WHEN l.smbl IS DISTINCT FROM f.smbl THEN 'smbl' END, CASE WHEN l.sctr IS DISTINCT FROM f.sctr THEN 'sctr' END,
                          CASE WHEN l.indsty IS DISTINCT FROM f.indsty THEN 'indsty' END, CASE WHEN l.shrs IS DISTINCT FROM f.shrs THEN 'shrs' END,
                          CASE WHEN l.shrprc IS DISTINCT FROM f.shrprc THEN 'shrprc' END, CASE WHEN l.cstmrid IS DISTINCT FROM f.cstmrid THEN 'cstmrid' END,
                          CASE WHEN l.txnts IS DISTINCT FROM f.txnts THEN 'txnts' END], LAMBDA x: x IS NOT NULL) AS changed
      FROM trade_ledger AS l FULL JOIN f ON l.txn_id = f.txn_id)
SELECT txn_id, status, CASE WHEN status = 'outdated' THEN changed ELSE [] END AS changed_columns
FROM b WHERE status <> 'outdated' OR LEN(changed) > 0
