-- Days present, first and last batch and runs of absence per client.
WITH days AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM (SELECT DISTINCT batch_date FROM txn_extract) d),
seen AS (SELECT DISTINCT t.client, d.n, d.batch_date FROM txn_extract t JOIN days d USING (batch_date) WHERE t.client IS NOT NULL),
gaps AS (SELECT client, n, batch_date, n - lag(n) OVER (PARTITION BY client ORDER BY n) AS gap FROM seen)
SELECT client, count(*) AS days_present, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(*) FILTER (WHERE gap > 1) AS absences
FROM gaps GROUP BY client
