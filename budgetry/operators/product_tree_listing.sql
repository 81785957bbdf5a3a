-- Distinct product tree nodes per level, with the number of accepted workbooks under each.
WITH valid AS (
  SELECT regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS c, regexp_replace(lower(product), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS p,
         regexp_replace(lower(subproduct), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS s
  FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance')
)
SELECT 'class' AS level, c AS node, count(*) AS portfolios FROM valid GROUP BY c
UNION ALL SELECT 'product', p, count(*) FROM valid GROUP BY p
UNION ALL SELECT 'subproduct', p || '_' || s, count(*) FROM valid GROUP BY p || '_' || s
