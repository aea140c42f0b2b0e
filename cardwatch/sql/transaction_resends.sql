-- Operations sent in more than one batch, and whether their values differ.
SELECT trans_id, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT batch_date) AS n_batches,
       count(DISTINCT (date, card, oper_type, amount, oper_result, terminal)) > 1 AS changed
FROM txn_extract
GROUP BY trans_id
HAVING count(DISTINCT batch_date) > 1
