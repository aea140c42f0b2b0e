-- Transactions after three days, keeping operations not re-sent.
WITH latest AS (SELECT batch_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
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
         (false) AS dele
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
         (false) AS dele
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
         (false) AS dele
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
)
SELECT * FROM t3
