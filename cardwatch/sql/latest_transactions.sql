-- Latest row per batch and key: latest date, then greatest trans_id, then
-- greatest attribute values in column order, NULL lowest.
SELECT batch_date, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM (
  SELECT batch_date, trans_id AS trans_id, date AS trans_date, card AS card_num, oper_type, amount AS amt, oper_result, terminal,
         row_number() OVER (PARTITION BY batch_date, trans_id
                            ORDER BY date DESC, trans_id DESC, date DESC NULLS LAST, card DESC NULLS LAST, oper_type DESC NULLS LAST, amount DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE trans_id IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1
