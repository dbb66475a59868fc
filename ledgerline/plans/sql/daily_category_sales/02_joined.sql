-- Step 2: join sales to both masters, reading the view of step 1.
CREATE OR REPLACE TEMPORARY VIEW category_joined AS
SELECT s.date_time, s.revenue, p.product_category
FROM typed_sales s
JOIN customer_master c ON s.customer_id = c.customer_id
JOIN product_master p ON s.product_id = p.product_id;
