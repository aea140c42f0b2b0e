-- Stored cards and accounts whose reference is not stored.
SELECT 'card_state' AS table_name, card_num AS row_key, account_num AS ref
FROM card_state c WHERE NOT EXISTS (SELECT 1 FROM account_state a WHERE a.account_num = c.account_num)
UNION ALL
SELECT 'account_state', account_num, client
FROM account_state a WHERE NOT EXISTS (SELECT 1 FROM client_state c WHERE c.client_id = a.client)
