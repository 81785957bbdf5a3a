-- Month-end deposit balance per deposit type: eop times the (unnormalised) composition share.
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
SELECT c.portfolio_id, c.scenario, c.t, c.member AS deposit_type, coalesce(e.eop, 0) * c.share AS eop_type
FROM comp c LEFT JOIN eop e USING (portfolio_id, scenario, t)
