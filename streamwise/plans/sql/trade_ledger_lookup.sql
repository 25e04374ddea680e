-- Ledger trades with 1 <= txn_id <= 1000.
SELECT txn_id, smbl, sctr, indsty, shrs, shrprc, cstmrid, txnts FROM trade_ledger WHERE txn_id BETWEEN 1 AND 1000
