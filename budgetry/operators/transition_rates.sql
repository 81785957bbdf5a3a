-- Complete 8 x 8 migration matrix of every loan and overdraft month, with the model's signs.
WITH pf AS (
  SELECT portfolio_id, CASE WHEN regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'overdraft' THEN -1.0 ELSE 1.0 END AS sign
  FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft')
), rows AS (
  SELECT DISTINCT f.* FROM flow_rates f JOIN pf USING (portfolio_id)
), months AS (SELECT DISTINCT portfolio_id, scenario, t FROM rows),
b(bucket) AS (VALUES ('B0'), ('B1A'), ('B1B'), ('B2'), ('B3'), ('B4+'), ('other'), ('new_sale'))
SELECT m.portfolio_id, m.scenario, m.t, fb.bucket AS from_bucket, tb.bucket AS to_bucket,
       coalesce(max(r.rate), 0) * max(pf.sign) AS rate
FROM months m JOIN pf USING (portfolio_id) CROSS JOIN b fb CROSS JOIN b tb
LEFT JOIN rows r ON r.portfolio_id = m.portfolio_id AND r.scenario = m.scenario AND r.t = m.t
                AND r.from_bucket = fb.bucket AND r.to_bucket = tb.bucket
GROUP BY ALL
