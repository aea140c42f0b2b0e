-- Consecutive successes of one account and batch in different cities,
-- the second less than (60 + 1) minutes after the first.
WITH s AS (
  SELECT batch_date, account, trans_id, date, amount, city, client,
         lead(trans_id) OVER w AS n_trans_id,
         lead(date) OVER w AS n_date,
         lead(city) OVER w AS n_city
  FROM txn_extract
  WHERE oper_result = 'Успешно' AND date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account ORDER BY date, trans_id, amount DESC, city NULLS FIRST, client NULLS FIRST)
)
SELECT DISTINCT batch_date, account, trans_id AS from_trans_id, city AS from_city, n_trans_id AS to_trans_id, n_city AS to_city, CAST(floor((epoch_us(n_date) - epoch_us(date)) / 60000000) AS INTEGER) AS minutes, client
FROM s
WHERE n_trans_id IS NOT NULL AND city IS NOT NULL AND n_city IS NOT NULL AND city <> n_city
  AND epoch_us(n_date) - epoch_us(date) < (60 + 1) * CAST(60000000 AS BIGINT)
