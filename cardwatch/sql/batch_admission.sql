-- Load status of each date token in the landing folder.
WITH m AS (WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM inbox_files)
SELECT path,
       CASE WHEN starts_with(name, 'passports_blacklist_') THEN 'blacklist' ELSE 'transactions' END AS kind,
       regexp_extract(name, '^(passports_blacklist_|transactions_)(.{8})\.xlsx$', 2) AS token,
       CASE WHEN regexp_full_match(regexp_extract(name, '^(passports_blacklist_|transactions_)(.{8})\.xlsx$', 2), '[0-9]{8}')
            THEN try_strptime(regexp_extract(name, '^(passports_blacklist_|transactions_)(.{8})\.xlsx$', 2), '%d%m%Y')::DATE END AS batch_date
FROM f
WHERE regexp_full_match(name, '(passports_blacklist_|transactions_).{8}\.xlsx'))
SELECT token, any_value(batch_date) AS batch_date,
       count(*) FILTER (WHERE kind = 'blacklist') AS n_blacklist,
       count(*) FILTER (WHERE kind = 'transactions') AS n_transactions,
       CASE WHEN any_value(batch_date) IS NULL THEN 'bad_date'
            WHEN count(*) FILTER (WHERE kind = 'blacklist') > 1 OR count(*) FILTER (WHERE kind = 'transactions') > 1 THEN 'duplicate'
            WHEN count(*) FILTER (WHERE kind = 'blacklist') = 0 OR count(*) FILTER (WHERE kind = 'transactions') = 0 THEN 'missing'
            ELSE 'ready' END AS status
FROM m GROUP BY token
