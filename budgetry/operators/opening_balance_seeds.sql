-- Clean opening balances per portfolio, book, bucket and history month (distinct rows of one bucket add up).
WITH pf AS (
  SELECT portfolio_id FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard')
)
SELECT portfolio_id, book, bucket, t, min(ord) AS ord, sum(coalesce(balance, 0)) AS balance
FROM (SELECT DISTINCT o.* FROM opening_balances o JOIN pf USING (portfolio_id))
GROUP BY portfolio_id, book, bucket, t
