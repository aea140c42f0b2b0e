-- Rule 2: successes later than midnight at the start of the contract's end date.
SELECT DISTINCT batch_date, trans_id, date AS event_dt, client
FROM txn_extract
WHERE oper_result = 'Успешно' AND date IS NOT NULL AND account_valid_to IS NOT NULL
  AND date > CAST(account_valid_to AS TIMESTAMP)
