-- Running total of new-book disbursement over the supplied months, history included.
WITH loans AS (SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'loan'),
d AS (
  SELECT portfolio_id, scenario, t, max(coalesce(value, 0)) AS v
  FROM driver_cells JOIN loans USING (portfolio_id)
  WHERE sheet = 'other_inputs_new' AND driver = 'disbursement' GROUP BY ALL
)
SELECT portfolio_id, scenario, t, sum(v) OVER (PARTITION BY portfolio_id, scenario ORDER BY t) AS cum_disbursement FROM d
