-- One row per extract row and failed check.
SELECT batch_date, trans_id, reason FROM (
  SELECT batch_date, trans_id, 'no_date' AS reason FROM txn_extract WHERE date IS NULL
  UNION ALL SELECT batch_date, trans_id, 'no_card' FROM txn_extract WHERE card IS NULL
  UNION ALL SELECT batch_date, trans_id, 'no_account' FROM txn_extract WHERE account IS NULL
  UNION ALL SELECT batch_date, trans_id, 'no_client' FROM txn_extract WHERE client IS NULL
  UNION ALL SELECT batch_date, trans_id, 'no_terminal' FROM txn_extract WHERE terminal IS NULL
  UNION ALL SELECT batch_date, trans_id, 'no_amount' FROM txn_extract WHERE amount IS NULL
  UNION ALL SELECT batch_date, trans_id, 'bad_result' FROM txn_extract
    WHERE oper_result IS NULL OR oper_result NOT IN ('Успешно', 'Отказ')
  UNION ALL SELECT batch_date, trans_id, 'bad_batch' FROM txn_extract
    WHERE batch_date IS DISTINCT FROM try_strptime(regexp_extract(source_file, 'transactions_([0-9]{8})', 1), '%d%m%Y')::DATE
) q
