-- Stored terminals after merging each of the ten days in turn.
WITH latest AS (SELECT batch_date, terminal_id, terminal_type, terminal_city, terminal_address
FROM (
  SELECT batch_date, terminal AS terminal_id, terminal_type, city AS terminal_city, address AS terminal_address,
         row_number() OVER (PARTITION BY batch_date, terminal
                            ORDER BY date DESC, trans_id DESC, terminal_type DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE terminal IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
t0 AS (SELECT terminal_id, terminal_type, terminal_city, terminal_address, create_dt, update_dt, deleted_flg FROM terminal_state),
d1 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t0 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-01') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t1 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-01 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-01 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d1
),
d2 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t1 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-02') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t2 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-02 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-02 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d2
),
d3 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t2 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-03') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-03' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t3 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-03 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-03 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d3
),
d4 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t3 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-04') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-04' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t4 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-04 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-04 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d4
),
d5 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t4 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-05') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-05' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t5 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-05 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-05 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d5
),
d6 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t5 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-06') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-06' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t6 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-06 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-06 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d6
),
d7 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t6 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-07') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-07' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t7 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-07 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-07 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d7
),
d8 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t7 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-08') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-08' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t8 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-08 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-08 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d8
),
d9 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t8 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-09') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-09' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t9 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-09 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-09 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d9
),
d10 AS (
  SELECT coalesce(t.terminal_id, c.terminal_id) AS terminal_id,
         t.terminal_type AS terminal_type, t.terminal_city AS terminal_city, t.terminal_address AS terminal_address,
         c.terminal_type AS c_terminal_type, c.terminal_city AS c_terminal_city, c.terminal_address AS c_terminal_address,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NULL) AS ins,
         (c.terminal_id IS NOT NULL AND t.terminal_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false))) AS upd,
         (p.k IS NULL AND t.terminal_id IS NOT NULL) AS dele
  FROM t9 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-10') c ON c.terminal_id = t.terminal_id
  LEFT JOIN (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-10' AND terminal IS NOT NULL) p ON p.k = t.terminal_id
),
t10 AS (
  SELECT terminal_id, CASE WHEN ins OR upd THEN c_terminal_type ELSE terminal_type END AS terminal_type, CASE WHEN ins OR upd THEN c_terminal_city ELSE terminal_city END AS terminal_city, CASE WHEN ins OR upd THEN c_terminal_address ELSE terminal_address END AS terminal_address,
         CASE WHEN ins THEN TIMESTAMP '2020-05-10 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-10 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d10
)
SELECT * FROM t10
