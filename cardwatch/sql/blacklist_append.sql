-- Every blacklist row as stored, listing time truncated to a date.
SELECT passport AS passport_num, CAST(start_dt AS DATE) AS entry_dt,
       CAST(batch_date AS TIMESTAMP) + INTERVAL 23 HOUR AS create_dt, CAST(NULL AS TIMESTAMP) AS update_dt
FROM blacklist_extract
