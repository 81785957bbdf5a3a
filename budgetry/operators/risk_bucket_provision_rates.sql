-- Provision rate of each loan and overdraft balance bucket and of bad-bank transfers.
WITH pf AS (SELECT portfolio_id, regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS cls FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft')),
rows AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member, m.ord, m.t, coalesce(m.value, 0) AS value, pf.cls
  FROM member_rates m JOIN pf USING (portfolio_id)
  WHERE (pf.cls <> 'creditcard' AND m.sheet = 'netflow_rate') OR (pf.cls = 'creditcard' AND m.sheet = 'netflow_rate_provision')
), smooth AS (
  SELECT *, CASE WHEN cls = 'creditcard' THEN value ELSE
            avg(value) OVER (PARTITION BY portfolio_id, scenario, member ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) END AS a
  FROM rows
), pd AS (
  SELECT portfolio_id, scenario, t, member,
         product(a) OVER (PARTITION BY portfolio_id, scenario, t ORDER BY ord DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd
  FROM smooth WHERE ord < 13 AND t >= -5
), rec AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member, m.t, coalesce(m.value, 0) AS value
  FROM member_rates m JOIN pf USING (portfolio_id) WHERE m.sheet = 'recovery_rate'
), lgd AS (SELECT portfolio_id, scenario, t, product(1 - value) AS lgd FROM rec GROUP BY ALL)
, q AS (
  SELECT pd.portfolio_id, pd.scenario, pd.t, pd.member, pd.pd * lgd.lgd AS q
  FROM pd JOIN lgd USING (portfolio_id, scenario, t)
), keys AS (SELECT DISTINCT portfolio_id, scenario, t FROM q),
m(bucket, member) AS (VALUES ('B0', 'B0'), ('B1A', 'B1'), ('B1B', 'B1'), ('B2', 'B2'), ('B3', 'B3'), ('bad_bank', 'B6'))
SELECT k.portfolio_id, k.scenario, k.t, m.bucket, q.q
FROM keys k CROSS JOIN m
LEFT JOIN q ON q.portfolio_id = k.portfolio_id AND q.scenario = k.scenario AND q.t = k.t AND q.member = m.member
