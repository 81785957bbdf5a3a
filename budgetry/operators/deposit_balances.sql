-- Month-end and average deposit balances by type and in total, forecast months with an eop row.
WITH dep AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'deposit'
), eop AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.t, coalesce(d.value, 0) AS eop
  FROM driver_cells d JOIN dep USING (portfolio_id) WHERE d.sheet = 'other_inputs' AND d.driver = 'eop'
), comp AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.t, m.member, coalesce(m.value, 0) AS share
  FROM member_rates m JOIN dep USING (portfolio_id) WHERE m.sheet = 'composition'
)
SELECT e.portfolio_id, e.scenario, e.t, c.member AS deposit_type,
       e.eop * c.share AS eop_type,
       CASE WHEN p.eop IS NOT NULL THEN (p.eop * coalesce(pc.share, 0) + e.eop * c.share) / 2 END AS adb_type,
       (p.eop + e.eop) / 2 AS adb
FROM eop e
JOIN comp c ON c.portfolio_id = e.portfolio_id AND c.scenario = e.scenario AND c.t = e.t
LEFT JOIN eop p ON p.portfolio_id = e.portfolio_id AND p.scenario = e.scenario AND p.t = e.t - 1
LEFT JOIN comp pc ON pc.portfolio_id = e.portfolio_id AND pc.scenario = e.scenario AND pc.t = e.t - 1
                 AND pc.member = c.member
WHERE e.t >= 0
