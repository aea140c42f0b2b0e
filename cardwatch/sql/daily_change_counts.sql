-- Keys each day inserted, updated and deleted in each entity.
(WITH latest AS (SELECT batch_date, terminal_id, terminal_type, terminal_city, terminal_address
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
SELECT DATE '2020-05-01' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d1 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-02' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d2 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-03' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d3 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-04' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d4 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-05' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d5 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-06' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d6 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-07' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d7 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-08' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d8 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-09' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d9 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-10' AS batch_date, 'terminals' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d10 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change)
UNION ALL
(WITH latest AS (SELECT batch_date, card_num, account_num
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
SELECT DATE '2020-05-01' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d1 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-02' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d2 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-03' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d3 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-04' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d4 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-05' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d5 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-06' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d6 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-07' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d7 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-08' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d8 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-09' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d9 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-10' AS batch_date, 'cards' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d10 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change)
UNION ALL
(WITH latest AS (SELECT batch_date, account_num, valid_to, client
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
SELECT DATE '2020-05-01' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d1 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-02' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d2 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-03' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d3 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-04' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d4 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-05' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d5 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-06' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d6 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-07' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d7 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-08' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d8 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-09' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d9 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-10' AS batch_date, 'accounts' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d10 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change)
UNION ALL
(WITH latest AS (SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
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
SELECT DATE '2020-05-01' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d1 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-02' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d2 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-03' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d3 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-04' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d4 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-05' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d5 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-06' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d6 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-07' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d7 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-08' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d8 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-09' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d9 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-10' AS batch_date, 'clients' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d10 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change)
UNION ALL
(WITH latest AS (SELECT batch_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM (
  SELECT batch_date, trans_id AS trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result, terminal,
         row_number() OVER (PARTITION BY batch_date, trans_id
                            ORDER BY date DESC, trans_id DESC, date DESC NULLS LAST, card DESC NULLS LAST, oper_type DESC NULLS LAST, amount DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE trans_id IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
t0 AS (SELECT CAST(NULL AS VARCHAR) AS trans_id, CAST(NULL AS TIMESTAMP) AS trans_date, CAST(NULL AS VARCHAR) AS card_num, CAST(NULL AS VARCHAR) AS oper_type, CAST(NULL AS DECIMAL(18,2)) AS amt, CAST(NULL AS VARCHAR) AS oper_result, CAST(NULL AS VARCHAR) AS terminal, CAST(NULL AS TIMESTAMP) AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt, CAST(NULL AS INTEGER) AS deleted_flg WHERE false),
d1 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t0 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-01') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t1 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-01 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-01 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d1
),
d2 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t1 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-02') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t2 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-02 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-02 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d2
),
d3 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t2 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-03') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-03' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t3 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-03 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-03 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d3
),
d4 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t3 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-04') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-04' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t4 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-04 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-04 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d4
),
d5 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t4 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-05') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-05' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t5 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-05 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-05 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d5
),
d6 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t5 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-06') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-06' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t6 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-06 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-06 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d6
),
d7 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t6 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-07') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-07' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t7 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-07 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-07 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d7
),
d8 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t7 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-08') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-08' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t8 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-08 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-08 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d8
),
d9 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t8 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-09') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-09' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t9 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-09 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-09 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d9
),
d10 AS (
  SELECT coalesce(t.trans_id, c.trans_id) AS trans_id,
         t.trans_date AS trans_date, t.card_num AS card_num, t.oper_type AS oper_type, t.amt AS amt, t.oper_result AS oper_result, t.terminal AS terminal,
         c.trans_date AS c_trans_date, c.card_num AS c_card_num, c.oper_type AS c_oper_type, c.amt AS c_amt, c.oper_result AS c_oper_result, c.terminal AS c_terminal,
         t.create_dt, t.update_dt, t.deleted_flg,
         (c.trans_id IS NOT NULL AND t.trans_id IS NULL) AS ins,
         (c.trans_id IS NOT NULL AND t.trans_id IS NOT NULL AND (t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false))) AS upd,
         (p.k IS NULL AND t.trans_id IS NOT NULL) AS dele
  FROM t9 t
  FULL OUTER JOIN (SELECT * FROM latest WHERE batch_date = DATE '2020-05-10') c ON c.trans_id = t.trans_id
  LEFT JOIN (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-10' AND trans_id IS NOT NULL) p ON p.k = t.trans_id
),
t10 AS (
  SELECT trans_id, CASE WHEN ins OR upd THEN c_trans_date ELSE trans_date END AS trans_date, CASE WHEN ins OR upd THEN c_card_num ELSE card_num END AS card_num, CASE WHEN ins OR upd THEN c_oper_type ELSE oper_type END AS oper_type, CASE WHEN ins OR upd THEN c_amt ELSE amt END AS amt, CASE WHEN ins OR upd THEN c_oper_result ELSE oper_result END AS oper_result, CASE WHEN ins OR upd THEN c_terminal ELSE terminal END AS terminal,
         CASE WHEN ins THEN TIMESTAMP '2020-05-10 23:00:00' ELSE create_dt END AS create_dt,
         CASE WHEN ins THEN NULL WHEN upd OR dele THEN TIMESTAMP '2020-05-10 23:00:00' ELSE update_dt END AS update_dt,
         CASE WHEN ins OR upd THEN 0 WHEN dele THEN 1 ELSE deleted_flg END AS deleted_flg
  FROM d10
)
SELECT DATE '2020-05-01' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d1 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-02' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d2 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-03' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d3 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-04' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d4 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-05' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d5 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-06' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d6 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-07' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d7 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-08' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d8 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-09' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d9 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change UNION ALL SELECT DATE '2020-05-10' AS batch_date, 'transactions' AS entity, c.change, count(*) FILTER (WHERE (c.change = 'insert' AND ins) OR (c.change = 'update' AND upd) OR (c.change = 'delete' AND dele)) AS n FROM d10 CROSS JOIN (VALUES ('insert'), ('update'), ('delete')) c(change) GROUP BY c.change)
