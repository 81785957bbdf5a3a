-- Opening good-bank balance per portfolio, book and history month.
WITH pf AS (
  SELECT portfolio_id, regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS cls FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard')
), obal AS (SELECT DISTINCT o.*, pf.cls FROM opening_balances o JOIN pf USING (portfolio_id))
SELECT portfolio_id, book, t,
       coalesce(sum(CASE WHEN (cls = 'creditcard' AND bucket IN ('B0', 'B1', 'B2', 'B3'))
                          OR (cls <> 'creditcard' AND bucket IN ('B0', 'B1A', 'B1B', 'B2', 'B3'))
                         THEN coalesce(balance, 0) END), 0) AS eop
FROM obal GROUP BY portfolio_id, book, t
