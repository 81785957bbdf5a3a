-- First-month outflow, inflow and net flow per bucket.
WITH pf AS (
  SELECT portfolio_id, CASE WHEN regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'overdraft' THEN -1.0 ELSE 1.0 END AS sign
  FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft')
), rates AS (
  SELECT portfolio_id, scenario, from_bucket, to_bucket, max(rate) AS rate
  FROM (SELECT DISTINCT f.* FROM flow_rates f JOIN pf USING (portfolio_id) WHERE f.t = 0) GROUP BY ALL
), keys AS (SELECT DISTINCT portfolio_id, scenario FROM flow_rates JOIN pf USING (portfolio_id) WHERE t = 0),
obal AS (
  SELECT DISTINCT o.portfolio_id, o.book, o.bucket, o.t, o.balance FROM opening_balances o JOIN pf USING (portfolio_id)
), books AS (SELECT DISTINCT portfolio_id, book FROM obal),
open1 AS (SELECT portfolio_id, book, bucket, sum(coalesce(balance, 0)) AS e FROM obal WHERE t = -1 GROUP BY ALL),
b(bucket) AS (VALUES ('B0'), ('B1A'), ('B1B'), ('B2'), ('B3'), ('B4+'), ('other'), ('new_sale'))
, flows AS (
SELECT k.portfolio_id, k.scenario, bk.book, fb.bucket AS from_bucket, tb.bucket AS to_bucket,
       coalesce(r.rate, 0) * pf.sign * coalesce(o.e, 0) AS flow
FROM keys k JOIN pf USING (portfolio_id) JOIN books bk USING (portfolio_id) CROSS JOIN b fb CROSS JOIN b tb
LEFT JOIN rates r ON r.portfolio_id = k.portfolio_id AND r.scenario = k.scenario AND r.from_bucket = fb.bucket
                 AND r.to_bucket = tb.bucket
LEFT JOIN open1 o ON o.portfolio_id = k.portfolio_id AND o.book IS NOT DISTINCT FROM bk.book AND o.bucket = fb.bucket
), o AS (SELECT portfolio_id, scenario, book, from_bucket AS bucket, sum(flow) AS outflow FROM flows GROUP BY ALL),
i AS (SELECT portfolio_id, scenario, book, to_bucket AS bucket, sum(flow) AS inflow FROM flows GROUP BY ALL)
SELECT o.portfolio_id, o.scenario, o.book, o.bucket, o.outflow, i.inflow, i.inflow - o.outflow AS net
FROM o JOIN i ON i.portfolio_id = o.portfolio_id AND i.scenario = o.scenario AND i.book IS NOT DISTINCT FROM o.book
             AND i.bucket = o.bucket
