-- Client details with the days they were valid; NULL counts as a value.
WITH latest AS (
  SELECT * FROM (
    SELECT batch_date, client AS client_id, last_name, first_name, patronymic, date_of_birth,
           passport AS passport_num, passport_valid_to, phone,
           row_number() OVER (PARTITION BY batch_date, client
                              ORDER BY date DESC, trans_id DESC, last_name DESC NULLS LAST, first_name DESC NULLS LAST,
                                       patronymic DESC NULLS LAST, date_of_birth DESC NULLS LAST, passport DESC NULLS LAST,
                                       passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
    FROM txn_extract WHERE client IS NOT NULL AND date IS NOT NULL) t
  WHERE rn = 1),
packed AS (
  SELECT *, {'a': last_name, 'b': first_name, 'c': patronymic, 'd': date_of_birth, 'e': passport_num,
             'f': passport_valid_to, 'g': phone}::VARCHAR AS details
  FROM latest),
compared AS (
  SELECT *, lag(details) OVER (PARTITION BY client_id ORDER BY batch_date) AS before FROM packed)
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       batch_date AS valid_from,
       (lead(batch_date) OVER (PARTITION BY client_id ORDER BY batch_date) - INTERVAL 1 DAY)::DATE AS valid_to
FROM compared
WHERE details IS DISTINCT FROM before
