-- Blacklist rows with the batch date read from their file name.
SELECT try_strptime(regexp_extract(source_file, 'passports_blacklist_([0-9]{8})', 1), '%d%m%Y')::DATE AS batch_date,
       passport, start_dt
FROM blacklist_extract
