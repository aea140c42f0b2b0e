-- Change classes of the first batch against the stored table before it.
WITH tgt AS (SELECT * FROM client_state),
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
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.client_id)
