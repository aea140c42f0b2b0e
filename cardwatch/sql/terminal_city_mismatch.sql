-- Stored and used spellings of a terminal's city that differ only in white space or case.
SELECT s.terminal_id, s.terminal_city AS stored_city, t.city AS operation_city, count(DISTINCT t.trans_id) AS operations
FROM terminal_snapshot s
JOIN txn_extract t ON t.terminal = s.terminal_id
WHERE s.terminal_city <> t.city
  AND lower(regexp_replace(s.terminal_city, '[\s\p{Z}\x0B\x{85}]', '', 'g')) = lower(regexp_replace(t.city, '[\s\p{Z}\x0B\x{85}]', '', 'g'))
GROUP BY ALL
