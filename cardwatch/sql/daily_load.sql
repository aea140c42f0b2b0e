-- Rows the first day's load appends to the report.
SELECT * FROM (WITH clients AS (WITH tgt AS (SELECT * FROM client_state),
ch AS (WITH tgt AS (SELECT * FROM client_state),
cand AS (SELECT * FROM (SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
FROM (
  SELECT batch_date, client AS client_id, last_name, first_name, patronymic, date_of_birth, passport AS passport_num, passport_valid_to, phone,
         row_number() OVER (PARTITION BY batch_date, client
                            ORDER BY date DESC, trans_id DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport DESC NULLS LAST, passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE client IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-01'),
pres AS (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND client IS NOT NULL)
SELECT c.client_id, c.last_name, c.first_name, c.patronymic, c.date_of_birth, c.passport_num, c.passport_valid_to, c.phone, 'insert' AS change FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.client_id = c.client_id)
UNION ALL
SELECT c.client_id, c.last_name, c.first_name, c.patronymic, c.date_of_birth, c.passport_num, c.passport_valid_to, c.phone, 'update' AS change FROM cand c JOIN tgt t ON t.client_id = c.client_id
WHERE t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false)
UNION ALL
SELECT t.client_id, t.last_name, t.first_name, t.patronymic, t.date_of_birth, t.passport_num, t.passport_valid_to, t.phone, 'delete' AS change FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.client_id))
SELECT coalesce(t.client_id, ch.client_id) AS client_id, CASE WHEN ch.change IN ('insert','update') THEN ch.last_name ELSE t.last_name END AS last_name, CASE WHEN ch.change IN ('insert','update') THEN ch.first_name ELSE t.first_name END AS first_name, CASE WHEN ch.change IN ('insert','update') THEN ch.patronymic ELSE t.patronymic END AS patronymic, CASE WHEN ch.change IN ('insert','update') THEN ch.date_of_birth ELSE t.date_of_birth END AS date_of_birth, CASE WHEN ch.change IN ('insert','update') THEN ch.passport_num ELSE t.passport_num END AS passport_num, CASE WHEN ch.change IN ('insert','update') THEN ch.passport_valid_to ELSE t.passport_valid_to END AS passport_valid_to, CASE WHEN ch.change IN ('insert','update') THEN ch.phone ELSE t.phone END AS phone,
  CASE WHEN ch.change = 'insert' THEN TIMESTAMP '2020-05-01 23:00:00' ELSE t.create_dt END AS create_dt,
  CASE WHEN ch.change = 'insert' THEN NULL WHEN ch.change IN ('update','delete') THEN TIMESTAMP '2020-05-01 23:00:00' ELSE t.update_dt END AS update_dt,
  CASE WHEN ch.change IN ('insert','update') THEN 0 WHEN ch.change = 'delete' THEN 1 ELSE t.deleted_flg END AS deleted_flg
FROM tgt t FULL OUTER JOIN ch ON ch.client_id = t.client_id),
lh AS (SELECT batch_date, client, rule, max(event_dt) AS event_dt
FROM (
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
) h
GROUP BY batch_date, client, rule)
SELECT lh.event_dt, c.passport_num AS passport,
       c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone,
       CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type,
       TIMESTAMP '2020-05-01 23:00:00' AS report_dt
FROM lh JOIN clients c ON c.client_id = lh.client
WHERE lh.batch_date = DATE '2020-05-01') a
WHERE NOT EXISTS (SELECT 1 FROM report_history r WHERE r.event_dt = a.event_dt AND r.passport = a.passport)
