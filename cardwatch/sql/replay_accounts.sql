-- Stored accounts after merging each of the ten days in turn.
WITH latest AS (SELECT batch_date, account_num, valid_to, client
FROM (
  SELECT batch_date, account AS account_num, account_valid_to AS valid_to, client,
         row_number() OVER (PARTITION BY batch_date, account
                            ORDER BY date DESC, trans_id DESC, account_valid_to DESC NULLS LAST, client DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE account IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
t0 AS (SELECT account_num, valid_to, client, create_dt, update_dt, deleted_flg FROM account_state),
d1 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t0 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-01') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND account IS NOT NULL) p ON p.k = t.account_num
),
t1 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-01 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-01 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d1
),
d2 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t1 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-02') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND account IS NOT NULL) p ON p.k = t.account_num
),
t2 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-02 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-02 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d2
),
d3 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t2 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-03') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-03' AND account IS NOT NULL) p ON p.k = t.account_num
),
t3 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-03 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-03 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d3
),
d4 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t3 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-04') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-04' AND account IS NOT NULL) p ON p.k = t.account_num
),
t4 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-04 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-04 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d4
),
d5 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t4 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-05') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-05' AND account IS NOT NULL) p ON p.k = t.account_num
),
t5 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-05 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-05 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d5
),
d6 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t5 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-06') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-06' AND account IS NOT NULL) p ON p.k = t.account_num
),
t6 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-06 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-06 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d6
),
d7 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t6 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-07') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-07' AND account IS NOT NULL) p ON p.k = t.account_num
),
t7 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-07 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-07 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d7
),
d8 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t7 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-08') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-08' AND account IS NOT NULL) p ON p.k = t.account_num
),
t8 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-08 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-08 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d8
),
d9 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t8 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-09') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-09' AND account IS NOT NULL) p ON p.k = t.account_num
),
t9 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-09 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-09 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d9
),
d10 AS (
  SELECT coalesce(t.account_num, c.account_num) AS account_num,
         t.valid_to AS valid_to, t.client AS client,
         c.valid_to AS c_valid_to, c.client AS c_client,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.account_num IS NOT NULL AND t.account_num IS NULL) AS ins,
         (c.account_num IS NOT NULL AND t.account_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false))) AS upd,
         (p.k IS NULL AND t.account_num IS NOT NULL) AS dele
  FROM t9 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-10') c ON c.account_num = t.account_num
  LEFT JOIN (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-10' AND account IS NOT NULL) p ON p.k = t.account_num
),
t10 AS (
  SELECT account_num, CASE WHEN ins OR upd THEN c_valid_to ELSE valid_to END AS valid_to, CASE WHEN ins OR upd THEN c_client ELSE client END AS client,
         CASE WHEN ins THEN TIMESTAMP '2020-05-10 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-10 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d10
)
SELECT * FROM t10
