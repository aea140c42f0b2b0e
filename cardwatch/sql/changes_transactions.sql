-- Transaction changes of the second batch against the table the first batch built.
WITH tgt AS (SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, TIMESTAMP '2020-05-01 23:00:00' AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt, 0 AS deleted_flg FROM (SELECT * FROM (SELECT batch_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM (
  SELECT batch_date, trans_id AS trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result, terminal,
         row_number() OVER (PARTITION BY batch_date, trans_id
                            ORDER BY date DESC, trans_id DESC, date DESC NULLS LAST, card DESC NULLS LAST, oper_type DESC NULLS LAST, amount DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE trans_id IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-01') d1),
cand AS (SELECT * FROM (SELECT batch_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM (
  SELECT batch_date, trans_id AS trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result, terminal,
         row_number() OVER (PARTITION BY batch_date, trans_id
                            ORDER BY date DESC, trans_id DESC, date DESC NULLS LAST, card DESC NULLS LAST, oper_type DESC NULLS LAST, amount DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE trans_id IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-02'),
pres AS (SELECT DISTINCT trans_id AS k FROM txn_extract WHERE batch_date = DATE '2020-05-02' AND trans_id IS NOT NULL)
SELECT c.trans_id, c.trans_date, c.card_num, c.oper_type, c.amt, c.oper_result, c.terminal, 'insert' AS change FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.trans_id = c.trans_id)
UNION ALL
SELECT c.trans_id, c.trans_date, c.card_num, c.oper_type, c.amt, c.oper_result, c.terminal, 'update' AS change FROM cand c JOIN tgt t ON t.trans_id = c.trans_id
WHERE t.deleted_flg = 1 OR coalesce(c.trans_date <> t.trans_date, false) OR coalesce(c.card_num <> t.card_num, false) OR coalesce(c.oper_type <> t.oper_type, false) OR coalesce(c.amt <> t.amt, false) OR coalesce(c.oper_result <> t.oper_result, false) OR coalesce(c.terminal <> t.terminal, false)
UNION ALL
SELECT t.trans_id, t.trans_date, t.card_num, t.oper_type, t.amt, t.oper_result, t.terminal, 'delete' AS change FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.trans_id)
