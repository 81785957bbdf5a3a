-- Per month and source bucket: pairs supplied, outflow to other buckets, diagonal rate and a flag.
WITH pf AS (
  SELECT portfolio_id, CASE WHEN regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'overdraft' THEN -1.0 ELSE 1.0 END AS sign
  FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft')
), r AS (
  SELECT f.portfolio_id, f.scenario, f.t, f.from_bucket, f.to_bucket, max(coalesce(f.rate, 0) * pf.sign) AS r
  FROM flow_rates f JOIN pf USING (portfolio_id) GROUP BY ALL
), c AS (
  SELECT portfolio_id, scenario, t, from_bucket, CAST(count(*) AS INTEGER) AS pairs,
         coalesce(sum(CASE WHEN to_bucket <> from_bucket THEN r END), 0) AS outflow,
         coalesce(max(CASE WHEN to_bucket = from_bucket THEN r END), 0) AS diagonal
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN pairs = 8 AND diagonal = 0 AND outflow >= 0 AND outflow < 1 THEN 'ok' ELSE 'check' END AS flag FROM c
