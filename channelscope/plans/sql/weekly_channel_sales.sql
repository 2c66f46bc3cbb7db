-- Weekly sales and units per city and channel from the newest arrival of each sale.
WITH cur AS (
    SELECT * FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_ts DESC) = 1
), lines AS (
    SELECT sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS week_start, city_id,
           CASE lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                WHEN 'e commerce' THEN 'ecommerce' WHEN 'general trade' THEN 'general_trade'
                WHEN 'horeca' THEN 'horeca' WHEN 'modern trade' THEN 'modern_trade'
                WHEN 'q commerce' THEN 'qcommerce' END AS ch,
           coalesce(sales, 0) AS sales, coalesce(units_sold, 0) AS units
    FROM cur
    WHERE sale_date IS NOT NULL AND city_id IS NOT NULL AND sale_date <> DATE '2023-01-01'
)
SELECT week_start, city_id,
       sum(CASE WHEN ch = 'ecommerce' THEN sales ELSE 0 END) AS ecommerce_sales,
       sum(CASE WHEN ch = 'general_trade' THEN sales ELSE 0 END) AS general_trade_sales,
       sum(CASE WHEN ch = 'horeca' THEN sales ELSE 0 END) AS horeca_sales,
       sum(CASE WHEN ch = 'modern_trade' THEN sales ELSE 0 END) AS modern_trade_sales,
       sum(CASE WHEN ch = 'qcommerce' THEN sales ELSE 0 END) AS qcommerce_sales,
       CAST(sum(CASE WHEN ch = 'ecommerce' THEN units ELSE 0 END) AS BIGINT) AS ecommerce_units,
       CAST(sum(CASE WHEN ch = 'general_trade' THEN units ELSE 0 END) AS BIGINT) AS general_trade_units,
       CAST(sum(CASE WHEN ch = 'horeca' THEN units ELSE 0 END) AS BIGINT) AS horeca_units,
       CAST(sum(CASE WHEN ch = 'modern_trade' THEN units ELSE 0 END) AS BIGINT) AS modern_trade_units,
       CAST(sum(CASE WHEN ch = 'qcommerce' THEN units ELSE 0 END) AS BIGINT) AS qcommerce_units
FROM lines
WHERE ch IS NOT NULL
GROUP BY week_start, city_id
