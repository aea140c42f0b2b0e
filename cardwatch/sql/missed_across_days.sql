-- City hops (3) and probing runs (4) over all days as one batch that no single day shows.
WITH kept AS (
  SELECT DATE '1970-01-01' AS batch_date, trans_id, date, account, client, oper_result, amount, city
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_id
                    ORDER BY batch_date DESC, date DESC NULLS LAST, account DESC NULLS LAST, client DESC NULLS LAST,
                             oper_result DESC NULLS LAST, amount DESC NULLS LAST, city DESC NULLS LAST) AS rn
        FROM txn_extract) t
  WHERE rn = 1),
rows AS (
  SELECT * FROM kept
  UNION ALL
  SELECT batch_date, trans_id, date, account, client, oper_result, amount, city FROM txn_extract),
hops AS (
  SELECT batch_date, client, date, city,
         lead(trans_id) OVER w AS next_id, lead(date) OVER w AS next_date, lead(city) OVER w AS next_city
  FROM rows WHERE oper_result = 'Успешно' AND date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account ORDER BY date, trans_id, amount DESC NULLS LAST, city NULLS FIRST, client NULLS FIRST)),
runs AS (
  SELECT batch_date, client, date, oper_result AS r0, amount AS a0,
         lead(oper_result, 1) OVER w AS r1, lead(amount, 1) OVER w AS a1,
         lead(oper_result, 2) OVER w AS r2, lead(amount, 2) OVER w AS a2,
         lead(oper_result, 3) OVER w AS r3, lead(amount, 3) OVER w AS a3,
         lead(trans_id, 3) OVER w AS last_id, lead(date, 3) OVER w AS last_date
  FROM rows WHERE date IS NOT NULL AND account IS NOT NULL
  WINDOW w AS (PARTITION BY batch_date, account
               ORDER BY date, trans_id, amount DESC NULLS LAST, city NULLS FIRST, client NULLS FIRST, oper_result NULLS FIRST)),
hits AS (
  SELECT 3 AS rule, batch_date, next_id AS trans_id, next_date AS event_dt, client
  FROM hops WHERE city <> next_city AND next_date - date < INTERVAL 61 MINUTE
  UNION
  SELECT 4, batch_date, last_id, last_date, client
  FROM runs WHERE r0 = 'Отказ' AND r1 = 'Отказ' AND r2 = 'Отказ' AND r3 = 'Успешно'
    AND a0 > a1 AND a1 > a2 AND a2 > a3 AND last_date - date < INTERVAL 21 MINUTE)
SELECT rule, trans_id, event_dt, client
FROM hits h
WHERE batch_date = DATE '1970-01-01'
  AND NOT EXISTS (SELECT 1 FROM hits d WHERE d.batch_date > DATE '1970-01-01' AND d.rule = h.rule AND d.trans_id = h.trans_id)
