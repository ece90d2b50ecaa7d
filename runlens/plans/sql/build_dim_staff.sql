SELECT username, e_mail, Linea, Sublinea FROM (
  SELECT lower(split_part(regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '@', 1)) AS username, regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') AS e_mail, Linea, Sublinea, _pos
  FROM staff_roster WHERE e_mail IS NOT NULL AND regexp_replace(e_mail, '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g') <> '') t
QUALIFY row_number() OVER (PARTITION BY username ORDER BY _pos) = 1
