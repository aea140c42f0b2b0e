-- Clients with 3 accounts, 4 cards or a card seen on two accounts.
WITH rows AS (
  SELECT nullif(trim(client, ' '), '') AS client, nullif(trim(account, ' '), '') AS account, nullif(trim(card, ' '), '') AS card
  FROM txn_extract),
moved AS (SELECT card FROM rows GROUP BY card HAVING count(DISTINCT account) >= 2)
SELECT client, count(DISTINCT account) AS accounts, count(DISTINCT card) AS cards,
       count(DISTINCT card) FILTER (WHERE card IN (SELECT card FROM moved WHERE card IS NOT NULL)) AS moved_cards
FROM rows
WHERE client IS NOT NULL
GROUP BY client
HAVING accounts >= 3 OR cards >= 4 OR moved_cards > 0
