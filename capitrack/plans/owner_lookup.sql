-- Board, analyst and manager with cleaned addresses.
SELECT b.board_number, b.board_name, b.analyst, lower(trim(a.email)) AS analyst_email, a.manager,
  lower(trim(m.email)) AS manager_email
FROM boards b LEFT JOIN contacts a ON a.name = b.analyst LEFT JOIN contacts m ON m.name = a.manager
