-- Operation rows with the batch date read from their file name.
SELECT try_strptime(regexp_extract(source_file, 'transactions_([0-9]{8})', 1), '%d%m%Y')::DATE AS batch_date,
       trans_id, date, card, account, account_valid_to, client, last_name, first_name, patronymic,
       date_of_birth, passport, passport_valid_to, phone, oper_type, amount, oper_result, terminal,
       terminal_type, city, address
FROM txn_extract
