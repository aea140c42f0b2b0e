-- Change classes of the first batch against the stored table before it.
WITH tgt AS (SELECT * FROM terminal_state),
cand AS (SELECT * FROM (SELECT batch_date, terminal_id, terminal_type, terminal_city, terminal_address
FROM (
  SELECT batch_date, terminal AS terminal_id, terminal_type, city AS terminal_city, address AS terminal_address,
         row_number() OVER (PARTITION BY batch_date, terminal
                            ORDER BY date DESC, trans_id DESC, terminal_type DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE terminal IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-01'),
pres AS (SELECT DISTINCT terminal AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND terminal IS NOT NULL)
SELECT c.terminal_id, c.terminal_type, c.terminal_city, c.terminal_address, 'insert' AS change FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.terminal_id = c.terminal_id)
UNION ALL
SELECT c.terminal_id, c.terminal_type, c.terminal_city, c.terminal_address, 'update' AS change FROM cand c JOIN tgt t ON t.terminal_id = c.terminal_id
WHERE t.deleted_flg = 1 OR coalesce(c.terminal_type <> t.terminal_type, false) OR coalesce(c.terminal_city <> t.terminal_city, false) OR coalesce(c.terminal_address <> t.terminal_address, false)
UNION ALL
SELECT t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address, 'delete' AS change FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.terminal_id)
