-- Rule 1 with the passport valid through its expiry date.
SELECT DISTINCT batch_date, trans_id, date AS event_dt, client
FROM txn_extract
WHERE oper_result = 'Успешно' AND date IS NOT NULL AND passport_valid_to IS NOT NULL
  AND CAST(date AS DATE) > passport_valid_to
