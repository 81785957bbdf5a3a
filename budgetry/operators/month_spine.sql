-- Monthly calendar of each accepted workbook, five history months included.
WITH valid AS (
  SELECT * FROM portfolios
  WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g')
        IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance')
), spine AS (
  SELECT portfolio_id, CAST(t AS INTEGER) AS t,
         CAST(make_date(start_year, start_month, 1) + to_months(CAST(t AS INTEGER)) AS DATE) AS month
  FROM valid, range(-5, num_months) r(t)
)
SELECT portfolio_id, t, month, strftime(month, '%B %Y') AS label,
       CAST(day(last_day(month)) AS INTEGER) AS days_in_month
FROM spine
