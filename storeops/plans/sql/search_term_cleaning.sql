SELECT DISTINCT ticket_id, exported_at, customer_name AS raw,
  regexp_replace(
    translate(regexp_replace(customer_name, '([()\[\]{}?*+\-|^$\\.&~# \t\n\r\x0B\f])', '\\\1', 'g'),
              chr(9) || chr(10) || chr(13) || '%,', ''),
    '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS cleaned
FROM tickets
