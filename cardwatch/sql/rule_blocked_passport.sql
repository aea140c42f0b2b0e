-- Rule 5: successes whose passport was listed, with a start time, in a
-- blacklist extract of the same or an earlier batch, on or after the first
-- listing date of those extracts at midnight.
SELECT DISTINCT t.batch_date, t.trans_id, t.date AS event_dt, t.client
FROM txn_extract t
WHERE t.oper_result = 'Успешно' AND t.date IS NOT NULL AND t.passport IS NOT NULL
  AND t.date >= (
    SELECT CAST(min(CAST(b.start_dt AS DATE)) AS TIMESTAMP)
    FROM blacklist_extract b
    WHERE b.passport = t.passport AND b.start_dt IS NOT NULL AND b.batch_date <= t.batch_date
  )
