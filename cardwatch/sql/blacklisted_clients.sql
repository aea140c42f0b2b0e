-- Stored clients after all days whose passport is on the blacklist.
WITH rc AS (WITH latest AS (SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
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
)
SELECT * FROM t10),
fe AS (SELECT passport AS passport_num, min(CAST(start_dt AS DATE)) AS first_entry_dt,
       min(batch_date) AS first_batch, count(*) AS listings
FROM blacklist_extract WHERE passport IS NOT NULL GROUP BY passport)
SELECT rc.client_id, rc.passport_num, fe.first_entry_dt, rc.deleted_flg FROM rc JOIN fe ON fe.passport_num = rc.passport_num
