-- Step 1: type the payload fields the analyses need, once per sale.
CREATE OR REPLACE TEMPORARY VIEW typed_sales AS
SELECT order_id,
       date_time,
       CAST(fields.customer_id AS BIGINT) AS customer_id,
       CAST(fields.product_id AS BIGINT) AS product_id,
       CAST(fields.revenue AS BIGINT) AS revenue
FROM (
  SELECT order_id, date_time,
         from_json(payload, 'customer_id STRING, product_id STRING, revenue STRING') AS fields
  FROM sale_records
);
