-- Latest row per batch and key: latest date, then greatest trans_id, then
-- greatest attribute values in column order, NULL lowest.
SELECT batch_date, card_num, account_num
FROM (
  SELECT batch_date, card AS card_num, account AS account_num,
         row_number() OVER (PARTITION BY batch_date, card
                            ORDER BY date DESC, trans_id DESC, account DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE card IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1
