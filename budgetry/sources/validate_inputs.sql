-- Workbooks and assumption cells a budget run rejects, with the first reason.
WITH p AS (
  SELECT portfolio_id,
         CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), '~$') THEN 'lock_file'
              WHEN regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g')
                   NOT IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance') THEN 'unknown_class'
              WHEN num_months < 1 THEN 'bad_horizon' END AS reason
  FROM portfolios
)
SELECT 'portfolios' AS source_table, portfolio_id, CAST(NULL AS VARCHAR) AS scenario, CAST(NULL AS VARCHAR) AS sheet,
       CAST(NULL AS VARCHAR) AS driver, CAST(NULL AS INTEGER) AS t, reason
FROM p WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'driver_cells', d.portfolio_id, d.scenario, d.sheet, d.driver, d.t, 'non_numeric'
FROM driver_cells d JOIN p ON p.portfolio_id = d.portfolio_id AND p.reason IS NULL
WHERE d.driver = 'disbursement' AND d.value IS NULL AND d.cell_text IS NOT NULL
