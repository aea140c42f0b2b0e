-- First listing date, first batch and number of listings per passport.
SELECT passport AS passport_num, min(CAST(start_dt AS DATE)) AS first_entry_dt,
       min(batch_date) AS first_batch, count(*) AS listings
FROM blacklist_extract WHERE passport IS NOT NULL GROUP BY passport
