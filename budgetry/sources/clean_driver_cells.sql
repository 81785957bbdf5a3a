-- One numeric value per portfolio, scenario, sheet, driver and month of accepted workbooks.
WITH valid AS (
  SELECT portfolio_id FROM portfolios
  WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g')
        IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance')
)
SELECT DISTINCT d.portfolio_id, d.scenario, d.sheet, d.driver, d.t,
       CASE WHEN d.sheet IN ('to_nii', 'to_nfi') THEN d.value ELSE coalesce(d.value, 0.0) END AS value
FROM driver_cells d JOIN valid USING (portfolio_id)
WHERE NOT (d.driver = 'disbursement' AND d.value IS NULL AND d.cell_text IS NOT NULL)
