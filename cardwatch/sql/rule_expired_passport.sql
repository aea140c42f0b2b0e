-- Rule 1: successes later than midnight at the start of the passport's expiry date.
SELECT DISTINCT batch_date, trans_id, date AS event_dt, client
FROM txn_extract
WHERE oper_result = 'Успешно' AND date IS NOT NULL AND passport_valid_to IS NOT NULL
  AND date > CAST(passport_valid_to AS TIMESTAMP)
