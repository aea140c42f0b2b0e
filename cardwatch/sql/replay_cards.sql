-- Stored cards after merging each of the ten days in turn.
WITH latest AS (SELECT batch_date, card_num, account_num
FROM (
  SELECT batch_date, card AS card_num, account AS account_num,
         row_number() OVER (PARTITION BY batch_date, card
                            ORDER BY date DESC, trans_id DESC, account DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE card IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
t0 AS (SELECT card_num, account_num, create_dt, update_dt, deleted_flg FROM card_state),
d1 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t0 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-01') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND card IS NOT NULL) p ON p.k = t.card_num
),
t1 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-01 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-01 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d1
),
d2 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t1 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-02') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND card IS NOT NULL) p ON p.k = t.card_num
),
t2 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-02 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-02 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d2
),
d3 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t2 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-03') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-03' AND card IS NOT NULL) p ON p.k = t.card_num
),
t3 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-03 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-03 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d3
),
d4 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t3 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-04') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-04' AND card IS NOT NULL) p ON p.k = t.card_num
),
t4 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-04 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-04 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d4
),
d5 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t4 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-05') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-05' AND card IS NOT NULL) p ON p.k = t.card_num
),
t5 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-05 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-05 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d5
),
d6 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t5 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-06') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-06' AND card IS NOT NULL) p ON p.k = t.card_num
),
t6 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-06 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-06 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d6
),
d7 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t6 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-07') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-07' AND card IS NOT NULL) p ON p.k = t.card_num
),
t7 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-07 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-07 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d7
),
d8 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t7 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-08') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-08' AND card IS NOT NULL) p ON p.k = t.card_num
),
t8 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-08 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-08 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d8
),
d9 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t8 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-09') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-09' AND card IS NOT NULL) p ON p.k = t.card_num
),
t9 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-09 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-09 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d9
),
d10 AS (
  SELECT coalesce(t.card_num, c.card_num) AS card_num,
         t.account_num AS account_num,
         c.account_num AS c_account_num,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.card_num IS NOT NULL AND t.card_num IS NULL) AS ins,
         (c.card_num IS NOT NULL AND t.card_num IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false))) AS upd,
         (p.k IS NULL AND t.card_num IS NOT NULL) AS dele
  FROM t9 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-10') c ON c.card_num = t.card_num
  LEFT JOIN (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-10' AND card IS NOT NULL) p ON p.k = t.card_num
),
t10 AS (
  SELECT card_num, CASE WHEN ins OR upd THEN c_account_num ELSE account_num END AS account_num,
         CASE WHEN ins THEN TIMESTAMP '2020-05-10 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-10 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d10
)
SELECT * FROM t10
