-- Sale lines, sales and units per product flavor and channel.
WITH cur AS (
    SELECT * FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_ts DESC) = 1
), lines AS (
    SELECT sku_id,
           CASE lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                WHEN 'e commerce' THEN 'ecommerce' WHEN 'general trade' THEN 'general_trade'
                WHEN 'horeca' THEN 'horeca' WHEN 'modern trade' THEN 'modern_trade'
                WHEN 'q commerce' THEN 'qcommerce' END AS channel,
           coalesce(sales, 0) AS sales, coalesce(units_sold, 0) AS units
    FROM cur
    WHERE sale_date IS NOT NULL AND city_id IS NOT NULL AND sale_date <> DATE '2023-01-01'
)
SELECT lower(regexp_replace(p.flavor, '^\s+|\s+$', '', 'g')) AS flavor, l.channel,
       count(*) AS lines, sum(l.sales) AS sales, CAST(sum(l.units) AS BIGINT) AS units
FROM lines l LEFT JOIN products p ON l.sku_id = p.sku_id
WHERE l.channel IS NOT NULL
GROUP BY 1, 2
