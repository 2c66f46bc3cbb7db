-- The newest arrival of each sale, every column as stored.
SELECT sale_id, sale_date, city_id, sku_id, channel, sales, units_sold, load_ts
FROM retail_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_ts DESC) = 1
