-- 3 consecutive declines with strictly falling amounts, then a success
-- at a lower amount, on one account and batch, the success less than
-- (20 + 1) minutes after the first decline.
WITH r AS (
  SELECT batch_date, account, trans_id, date, amount, oper_result, client,
         lead(oper_result, 1) OVER w AS res1, lead(amount, 1) OVER w AS amt1, lead(date, 1) OVER w AS date1, lead(trans_id, 1) OVER w AS tid1,
         lead(oper_result, 2) OVER w AS res2, lead(amount, 2) OVER w AS amt2, lead(date, 2) OVER w AS date2, lead(trans_id, 2) OVER w AS tid2,
         lead(oper_result, 3) OVER w AS res3, lead(amount, 3) OVER w AS amt3, lead(date, 3) OVER w AS date3, lead(trans_id, 3) OVER w AS tid3
  FROM txn_extract
  WHERE date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account ORDER BY date, trans_id, amount DESC, city NULLS FIRST, client NULLS FIRST, oper_result NULLS FIRST)
)
SELECT DISTINCT batch_date, account, trans_id AS first_trans_id, tid3 AS last_trans_id, amount AS first_amount, amt3 AS last_amount, CAST(floor((epoch_us(date3) - epoch_us(date)) / 60000000) AS INTEGER) AS minutes, client
FROM r
WHERE oper_result = 'Отказ' AND res1 = 'Отказ' AND res2 = 'Отказ' AND res3 = 'Успешно' AND amount > amt1 AND amt1 > amt2 AND amt2 > amt3 AND epoch_us(date3) - epoch_us(date) < (20 + 1) * CAST(60000000 AS BIGINT)
