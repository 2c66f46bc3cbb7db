-- Week-over-week change of each channel's sales per city: each week against the calendar
-- week just before, matched by a self-join, so weeks without sales give no previous value.
WITH cur AS (
    SELECT * FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_ts DESC) = 1
), lines AS (
    SELECT sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS week_start, city_id,
           CASE lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                WHEN 'e commerce' THEN 'ecommerce' WHEN 'general trade' THEN 'general_trade'
                WHEN 'horeca' THEN 'horeca' WHEN 'modern trade' THEN 'modern_trade'
                WHEN 'q commerce' THEN 'qcommerce' END AS ch,
           coalesce(sales, 0) AS sales
    FROM cur
    WHERE sale_date IS NOT NULL AND city_id IS NOT NULL AND sale_date <> DATE '2023-01-01'
), weeks AS (
    SELECT DISTINCT week_start, city_id FROM lines WHERE ch IS NOT NULL
), channels AS (
    SELECT unnest(['ecommerce', 'general_trade', 'horeca', 'modern_trade', 'qcommerce']) AS channel
), weekly AS (
    SELECT w.week_start, w.city_id, c.channel,
           coalesce((SELECT sum(l.sales) FROM lines l
                     WHERE l.week_start = w.week_start AND l.city_id = w.city_id AND l.ch = c.channel), 0) AS sales
    FROM weeks w, channels c
)
SELECT cur.week_start, cur.city_id, cur.channel, cur.sales, prev.sales AS prev_sales,
       cur.sales - prev.sales AS sales_change,
       CASE WHEN prev.sales <> 0 THEN (cur.sales - prev.sales) / abs(prev.sales) END AS sales_growth
FROM weekly cur
LEFT JOIN weekly prev
  ON prev.city_id = cur.city_id AND prev.channel = cur.channel AND prev.week_start = cur.week_start - 7
