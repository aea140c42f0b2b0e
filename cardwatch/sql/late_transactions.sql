-- Operations whose calendar day is before the batch they arrived in.
SELECT DISTINCT batch_date, trans_id, date, CAST(batch_date - CAST(date AS DATE) AS INTEGER) AS days_late
FROM txn_extract
WHERE date IS NOT NULL AND CAST(date AS DATE) < batch_date
