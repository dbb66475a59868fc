-- Step 3: revenue per UTC day and product category.
SELECT date_from_unix_date(CAST(floor(unix_micros(date_time) / 86400000000) AS INT)) AS sales_date,
       product_category,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM category_joined
WHERE revenue IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2;
