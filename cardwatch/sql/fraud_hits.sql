-- Raw hits of the four report rules, tagged with their fraud type id.
SELECT DISTINCT batch_date, event_dt, client, rule FROM (
  SELECT batch_date, event_dt, client, 1 AS rule FROM (SELECT DISTINCT batch_date, trans_id, date AS event_dt, client
FROM txn_extract
WHERE oper_result = 'Успешно' AND date IS NOT NULL AND passport_valid_to IS NOT NULL
  AND date > CAST(passport_valid_to AS TIMESTAMP)) r1
  UNION ALL
  SELECT batch_date, event_dt, client, 2 AS rule FROM (SELECT DISTINCT batch_date, trans_id, date AS event_dt, client
FROM txn_extract
WHERE oper_result = 'Успешно' AND date IS NOT NULL AND account_valid_to IS NOT NULL
  AND date > CAST(account_valid_to AS TIMESTAMP)) r2
  UNION ALL
  SELECT batch_date, event_dt, client, 3 AS rule FROM (WITH s AS (
  SELECT batch_date, account, trans_id, date, amount, city, client,
         lead(trans_id) OVER w AS n_trans_id,
         lead(date) OVER w AS n_date,
         lead(city) OVER w AS n_city
  FROM txn_extract
  WHERE oper_result = 'Успешно' AND date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account ORDER BY date, trans_id, amount DESC, city NULLS FIRST, client NULLS FIRST)
)
SELECT DISTINCT batch_date, n_trans_id AS trans_id, n_date AS event_dt, client
FROM s
WHERE n_trans_id IS NOT NULL AND city IS NOT NULL AND n_city IS NOT NULL AND city <> n_city
  AND epoch_us(n_date) - epoch_us(date) < (60 + 1) * CAST(60000000 AS BIGINT)) r3
  UNION ALL
  SELECT batch_date, event_dt, client, 4 AS rule FROM (WITH r AS (
  SELECT batch_date, account, trans_id, date, amount, oper_result, client,
         lead(oper_result, 1) OVER w AS res1, lead(amount, 1) OVER w AS amt1, lead(date, 1) OVER w AS date1, lead(trans_id, 1) OVER w AS tid1,
         lead(oper_result, 2) OVER w AS res2, lead(amount, 2) OVER w AS amt2, lead(date, 2) OVER w AS date2, lead(trans_id, 2) OVER w AS tid2,
         lead(oper_result, 3) OVER w AS res3, lead(amount, 3) OVER w AS amt3, lead(date, 3) OVER w AS date3, lead(trans_id, 3) OVER w AS tid3
  FROM txn_extract
  WHERE date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account ORDER BY date, trans_id, amount DESC, oper_result NULLS FIRST, client NULLS FIRST, city NULLS FIRST)
)
SELECT DISTINCT batch_date, tid3 AS trans_id, date3 AS event_dt, client
FROM r
WHERE oper_result = 'Отказ' AND res1 = 'Отказ' AND res2 = 'Отказ' AND res3 = 'Успешно' AND amount > amt1 AND amt1 > amt2 AND amt2 > amt3 AND epoch_us(date3) - epoch_us(date) < (20 + 1) * CAST(60000000 AS BIGINT)) r4
) u
