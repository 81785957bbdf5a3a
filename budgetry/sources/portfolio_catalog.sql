-- Accepted workbooks, one clean row each.
WITH valid AS (
  SELECT *, regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS cls
  FROM portfolios
  WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
)
SELECT portfolio_id,
       cls AS product_class,
       regexp_replace(lower(product), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS product_key,
       regexp_replace(lower(product), '[\s\p{Z}\x0B\x{85}]+', '', 'g') || '_' ||
         regexp_replace(lower(subproduct), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS subproduct_key,
       make_date(start_year, start_month, 1) AS start_date,
       CAST(make_date(start_year, start_month, 1) + to_months(num_months - 1) AS DATE) AS end_date,
       num_months,
       CASE WHEN cls <> 'loan' THEN NULL
            WHEN lower(payment_method) = 'eqp' THEN 'eqp'
            WHEN lower(payment_method) = 'emi' THEN 'emi'
            ELSE 'bullet' END AS payment_rule
FROM valid
WHERE cls IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance')
