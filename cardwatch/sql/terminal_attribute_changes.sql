-- Terminals whose type, city or address changed since their previous day.
WITH l AS (SELECT batch_date, terminal_id, terminal_type, terminal_city, terminal_address
FROM (
  SELECT batch_date, terminal AS terminal_id, terminal_type, city AS terminal_city, address AS terminal_address,
         row_number() OVER (PARTITION BY batch_date, terminal
                            ORDER BY date DESC, trans_id DESC, terminal_type DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM txn_extract
  WHERE terminal IS NOT NULL AND date IS NOT NULL
) t
WHERE rn = 1),
w AS (
  SELECT *, lag(terminal_type) OVER (PARTITION BY terminal_id ORDER BY batch_date) AS p_terminal_type, lag(terminal_city) OVER (PARTITION BY terminal_id ORDER BY batch_date) AS p_terminal_city, lag(terminal_address) OVER (PARTITION BY terminal_id ORDER BY batch_date) AS p_terminal_address,
         row_number() OVER (PARTITION BY terminal_id ORDER BY batch_date) AS rn
  FROM l
)
SELECT terminal_id, batch_date, terminal_type IS DISTINCT FROM p_terminal_type AS type_changed, terminal_city IS DISTINCT FROM p_terminal_city AS city_changed, terminal_address IS DISTINCT FROM p_terminal_address AS address_changed FROM w WHERE rn > 1 AND (terminal_type IS DISTINCT FROM p_terminal_type OR terminal_city IS DISTINCT FROM p_terminal_city OR terminal_address IS DISTINCT FROM p_terminal_address)
