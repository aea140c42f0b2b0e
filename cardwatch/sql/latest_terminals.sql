-- Latest row per batch and key: latest date, then greatest trans_id, then
-- greatest attribute values in column order, NULL lowest.
SELECT batch_date, terminal_id, terminal_type, terminal_city, terminal_address
FROM (
  SELECT batch_date, terminal AS terminal_id, terminal_type, city AS terminal_city, address AS terminal_address,
         row_number() OVER (PARTITION BY batch_date, terminal
                            ORDER BY date DESC, trans_id DESC, terminal_type DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE terminal IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1
