-- Latest row per batch and key: latest date, then greatest trans_id, then
-- greatest attribute values in column order, NULL lowest.
SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
FROM (
  SELECT batch_date, client AS client_id, last_name, first_name, patronymic, date_of_birth, passport AS passport_num, passport_valid_to, phone,
         row_number() OVER (PARTITION BY batch_date, client
                            ORDER BY date DESC, trans_id DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport DESC NULLS LAST, passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE client IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1
