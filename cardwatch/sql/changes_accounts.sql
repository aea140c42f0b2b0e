-- Change classes of the first batch against the stored table before it.
WITH tgt AS (SELECT * FROM account_state),
cand AS (SELECT * FROM (SELECT batch_date, account_num, valid_to, client
FROM (
  SELECT batch_date, account AS account_num, account_valid_to AS valid_to, client,
         row_number() OVER (PARTITION BY batch_date, account
                            ORDER BY date DESC, trans_id DESC, account_valid_to DESC NULLS LAST, client DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE account IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-01'),
pres AS (SELECT DISTINCT account AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND account IS NOT NULL)
SELECT c.account_num, c.valid_to, c.client, 'insert' AS change FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.account_num = c.account_num)
UNION ALL
SELECT c.account_num, c.valid_to, c.client, 'update' AS change FROM cand c JOIN tgt t ON t.account_num = c.account_num
WHERE t.deleted_flg = 1 OR coalesce(c.valid_to <> t.valid_to, false) OR coalesce(c.client <> t.client, false)
UNION ALL
SELECT t.account_num, t.valid_to, t.client, 'delete' AS change FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.account_num)
