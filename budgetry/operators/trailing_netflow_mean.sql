-- Twelve-month trailing mean of loan and overdraft netflow rates over the months supplied.
WITH pf AS (SELECT portfolio_id FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft')),
rows AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member, m.t, coalesce(m.value, 0) AS value
  FROM member_rates m JOIN pf USING (portfolio_id) WHERE m.sheet = 'netflow_rate'
)
SELECT portfolio_id, scenario, member, t,
       avg(value) OVER (PARTITION BY portfolio_id, scenario, member ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS mean12
FROM rows
