-- Cards whose account differs from their previous day's.
WITH l AS (SELECT batch_date, card_num, account_num
FROM (
  SELECT batch_date, card AS card_num, account AS account_num,
         row_number() OVER (PARTITION BY batch_date, card
                            ORDER BY date DESC, trans_id DESC, account DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE card IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
w AS (
  SELECT *, lag(account_num) OVER (PARTITION BY card_num ORDER BY batch_date) AS p_account_num,
         row_number() OVER (PARTITION BY card_num ORDER BY batch_date) AS rn
  FROM l
)
SELECT card_num, batch_date, p_account_num AS old_account, account_num AS new_account FROM w WHERE rn > 1 AND (account_num IS DISTINCT FROM p_account_num)
