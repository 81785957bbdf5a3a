-- Share of a defaulted balance lost after all recovery stages, per month.
WITH pf AS (SELECT portfolio_id FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard')),
rows AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member, m.t, coalesce(m.value, 0) AS value
  FROM member_rates m JOIN pf USING (portfolio_id) WHERE m.sheet = 'recovery_rate'
)
SELECT portfolio_id, scenario, t, product(1 - value) AS lgd FROM rows GROUP BY ALL
