-- Groups of identical extract rows sent two or more times.
SELECT batch_date, trans_id, count(*) AS copies
FROM txn_extract
GROUP BY trans_id, date, card, account, account_valid_to, client, last_name, first_name, patronymic, date_of_birth, passport, passport_valid_to, phone, oper_type, amount, oper_result, terminal, terminal_type, city, address, batch_date, source_file
HAVING count(*) > 1
