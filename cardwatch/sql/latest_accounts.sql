-- Latest row per batch and key: latest date, then greatest trans_id, then
-- greatest attribute values in column order, NULL lowest.
SELECT batch_date, account_num, valid_to, client
FROM (
  SELECT batch_date, account AS account_num, account_valid_to AS valid_to, client,
         row_number() OVER (PARTITION BY batch_date, account
                            ORDER BY date DESC, trans_id DESC, account_valid_to DESC NULLS LAST, client DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE account IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1
