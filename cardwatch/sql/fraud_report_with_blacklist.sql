-- Rows the first day appends with blocked passports reported as rule 1.
WITH latest AS (SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
FROM (
  SELECT batch_date, client AS client_id, last_name, first_name, patronymic, date_of_birth, passport AS passport_num, passport_valid_to, phone,
         row_number() OVER (PARTITION BY batch_date, client
                            ORDER BY date DESC, trans_id DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport DESC NULLS LAST, passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE client IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
t0 AS (SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, create_dt, update_dt, deleted_flg FROM client_state),
d1 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t0 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-01') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND client IS NOT NULL) p ON p.k = t.client_id
),
t1 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-01 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-01 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d1
),
d2 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t1 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-02') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND client IS NOT NULL) p ON p.k = t.client_id
),
t2 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-02 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-02 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d2
),
d3 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t2 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-03') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-03' AND client IS NOT NULL) p ON p.k = t.client_id
),
t3 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-03 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-03 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d3
),
d4 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t3 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-04') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-04' AND client IS NOT NULL) p ON p.k = t.client_id
),
t4 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-04 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-04 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d4
),
d5 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t4 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-05') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-05' AND client IS NOT NULL) p ON p.k = t.client_id
),
t5 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-05 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-05 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d5
),
d6 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t5 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-06') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-06' AND client IS NOT NULL) p ON p.k = t.client_id
),
t6 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-06 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-06 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d6
),
d7 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t6 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-07') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-07' AND client IS NOT NULL) p ON p.k = t.client_id
),
t7 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-07 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-07 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d7
),
d8 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t7 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-08') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-08' AND client IS NOT NULL) p ON p.k = t.client_id
),
t8 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-08 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-08 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d8
),
d9 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t8 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-09') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-09' AND client IS NOT NULL) p ON p.k = t.client_id
),
t9 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-09 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-09 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d9
),
d10 AS (
  SELECT coalesce(t.client_id, c.client_id) AS client_id,
         t.last_name AS last_name, t.first_name AS first_name, t.patronymic AS patronymic, t.date_of_birth AS date_of_birth, t.passport_num AS passport_num, t.passport_valid_to AS passport_valid_to, t.phone AS phone,
         c.last_name AS c_last_name, c.first_name AS c_first_name, c.patronymic AS c_patronymic, c.date_of_birth AS c_date_of_birth, c.passport_num AS c_passport_num, c.passport_valid_to AS c_passport_valid_to, c.phone AS c_phone,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.client_id IS NOT NULL AND t.client_id IS NULL) AS ins,
         (c.client_id IS NOT NULL AND t.client_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.last_name <> t.last_name, false) OR coalesce(c.first_name <> t.first_name, false) OR coalesce(c.patronymic <> t.patronymic, false) OR coalesce(c.date_of_birth <> t.date_of_birth, false) OR coalesce(c.passport_num <> t.passport_num, false) OR coalesce(c.passport_valid_to <> t.passport_valid_to, false) OR coalesce(c.phone <> t.phone, false))) AS upd,
         (p.k IS NULL AND t.client_id IS NOT NULL) AS dele
  FROM t9 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-10') c ON c.client_id = t.client_id
  LEFT JOIN (SELECT DISTINCT client AS k FROM txn_extract WHERE batch_date = DATE '2020-05-10' AND client IS NOT NULL) p ON p.k = t.client_id
),
t10 AS (
  SELECT client_id, CASE WHEN ins OR upd THEN c_last_name ELSE last_name END AS last_name, CASE WHEN ins OR upd THEN c_first_name ELSE first_name END AS first_name, CASE WHEN ins OR upd THEN c_patronymic ELSE patronymic END AS patronymic, CASE WHEN ins OR upd THEN c_date_of_birth ELSE date_of_birth END AS date_of_birth, CASE WHEN ins OR upd THEN c_passport_num ELSE passport_num END AS passport_num, CASE WHEN ins OR upd THEN c_passport_valid_to ELSE passport_valid_to END AS passport_valid_to, CASE WHEN ins OR upd THEN c_phone ELSE phone END AS phone,
         CASE WHEN ins THEN TIMESTAMP '2020-05-10 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-10 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d10
),
lh AS (SELECT batch_date, client, rule, max(event_dt) AS event_dt FROM (SELECT DISTINCT * FROM (SELECT DISTINCT batch_date, event_dt, client, rule FROM (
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
) u UNION ALL SELECT batch_date, event_dt, client, 1 AS rule FROM (SELECT DISTINCT t.batch_date, t.trans_id, t.date AS event_dt, t.client
FROM txn_extract t
WHERE t.oper_result = 'Успешно' AND t.date IS NOT NULL AND t.passport IS NOT NULL
  AND t.date >= (
    SELECT CAST(min(CAST(b.start_dt AS DATE)) AS TIMESTAMP)
    FROM blacklist_extract b
    WHERE b.passport = t.passport AND b.start_dt IS NOT NULL AND b.batch_date <= t.batch_date
  )) b) u) h GROUP BY ALL),
alerts AS (SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-01 23:00:00' AS report_dt FROM lh JOIN t1 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-01' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-02 23:00:00' AS report_dt FROM lh JOIN t2 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-02' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-03 23:00:00' AS report_dt FROM lh JOIN t3 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-03' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-04 23:00:00' AS report_dt FROM lh JOIN t4 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-04' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-05 23:00:00' AS report_dt FROM lh JOIN t5 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-05' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-06 23:00:00' AS report_dt FROM lh JOIN t6 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-06' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-07 23:00:00' AS report_dt FROM lh JOIN t7 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-07' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-08 23:00:00' AS report_dt FROM lh JOIN t8 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-08' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-09 23:00:00' AS report_dt FROM lh JOIN t9 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-09' UNION ALL SELECT lh.batch_date, lh.event_dt, c.passport_num AS passport, c.last_name || ' ' || c.first_name || ' ' || c.patronymic AS fio, c.phone, CASE lh.rule
         WHEN 1 THEN 'Совершение операции при просроченном или заблокированном паспорте'
         WHEN 2 THEN 'Совершение операции при недействующем договоре'
         WHEN 3 THEN 'Совершение операций в разных городах в течение одного часа'
         WHEN 4 THEN 'Попытка подбора суммы' END AS event_type, TIMESTAMP '2020-05-10 23:00:00' AS report_dt FROM lh JOIN t10 c ON c.client_id = lh.client WHERE lh.batch_date = DATE '2020-05-10'),
appended AS (
  SELECT a.* FROM alerts a
  WHERE NOT EXISTS (SELECT 1 FROM report_history r WHERE r.event_dt = a.event_dt AND r.passport = a.passport)
    AND NOT EXISTS (SELECT 1 FROM alerts r WHERE r.batch_date < a.batch_date AND r.event_dt = a.event_dt AND r.passport = a.passport)
)
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM appended WHERE batch_date = DATE '2020-05-01'
