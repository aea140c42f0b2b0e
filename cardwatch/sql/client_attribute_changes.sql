-- Names of the client attributes changed since the client's previous day.
WITH l AS (SELECT batch_date, client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
FROM (
  SELECT batch_date, client AS client_id, last_name, first_name, patronymic, date_of_birth, passport AS passport_num, passport_valid_to, phone,
         row_number() OVER (PARTITION BY batch_date, client
                            ORDER BY date DESC, trans_id DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport DESC NULLS LAST, passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE client IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
w AS (
  SELECT *, lag(last_name) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_last_name, lag(first_name) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_first_name, lag(patronymic) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_patronymic, lag(date_of_birth) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_date_of_birth, lag(passport_num) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_passport_num, lag(passport_valid_to) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_passport_valid_to, lag(phone) OVER (PARTITION BY client_id ORDER BY batch_date) AS p_phone,
         row_number() OVER (PARTITION BY client_id ORDER BY batch_date) AS rn
  FROM l
)
SELECT client_id, batch_date, list_filter([CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END, CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END, CASE WHEN patronymic IS DISTINCT FROM p_patronymic THEN 'patronymic' END, CASE WHEN date_of_birth IS DISTINCT FROM p_date_of_birth THEN 'date_of_birth' END, CASE WHEN passport_num IS DISTINCT FROM p_passport_num THEN 'passport_num' END, CASE WHEN passport_valid_to IS DISTINCT FROM p_passport_valid_to THEN 'passport_valid_to' END, CASE WHEN phone IS DISTINCT FROM p_phone THEN 'phone' END], lambda x: x IS NOT NULL) AS changed FROM w WHERE rn > 1 AND (last_name IS DISTINCT FROM p_last_name OR first_name IS DISTINCT FROM p_first_name OR patronymic IS DISTINCT FROM p_patronymic OR date_of_birth IS DISTINCT FROM p_date_of_birth OR passport_num IS DISTINCT FROM p_passport_num OR passport_valid_to IS DISTINCT FROM p_passport_valid_to OR phone IS DISTINCT FROM p_phone)
