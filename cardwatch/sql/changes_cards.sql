-- Change classes of the first batch against the stored table before it.
WITH tgt AS (SELECT * FROM card_state),
cand AS (SELECT * FROM (SELECT batch_date, card_num, account_num
FROM (
  SELECT batch_date, card AS card_num, account AS account_num,
         row_number() OVER (PARTITION BY batch_date, card
                            ORDER BY date DESC, trans_id DESC, account DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE card IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1) l WHERE batch_date = DATE '2020-05-01'),
pres AS (SELECT DISTINCT card AS k FROM txn_extract WHERE batch_date = DATE '2020-05-01' AND card IS NOT NULL)
SELECT c.card_num, c.account_num, 'insert' AS change FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.card_num = c.card_num)
UNION ALL
SELECT c.card_num, c.account_num, 'update' AS change FROM cand c JOIN tgt t ON t.card_num = c.card_num
WHERE t.deleted_flg = 1 OR coalesce(c.account_num <> t.account_num, false)
UNION ALL
SELECT t.card_num, t.account_num, 'delete' AS change FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.k = t.card_num)
