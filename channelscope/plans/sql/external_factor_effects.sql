-- Slope and correlation of channel sales on external factors, both as differences from their city's mean.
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
), weekly AS (
    SELECT week_start, city_id, unnest(['ecommerce', 'general_trade', 'horeca', 'modern_trade', 'qcommerce']) AS channel,
           unnest([sum(CASE WHEN ch = 'ecommerce' THEN sales ELSE 0 END), sum(CASE WHEN ch = 'general_trade' THEN sales ELSE 0 END), sum(CASE WHEN ch = 'horeca' THEN sales ELSE 0 END), sum(CASE WHEN ch = 'modern_trade' THEN sales ELSE 0 END), sum(CASE WHEN ch = 'qcommerce' THEN sales ELSE 0 END)]) AS sales
    FROM lines WHERE ch IS NOT NULL
    GROUP BY week_start, city_id
), latest AS (
    SELECT * FROM market_factors
    QUALIFY row_number() OVER (PARTITION BY week_start, city_id ORDER BY recorded_at DESC, record_id DESC) = 1
), pairs AS (
    SELECT city_id, channel, sales,
           unnest(['avg_temp_c', 'rainfall_mm', 'fuel_price', 'consumer_confidence', 'promo_intensity', 'festival']) AS factor,
           unnest([avg_temp_c, rainfall_mm, fuel_price, consumer_confidence, promo_intensity, CAST(festival IS NOT NULL AS DOUBLE)]) AS x
    FROM weekly JOIN latest USING (week_start, city_id)
), centred AS (
    SELECT channel, factor, sales / avg(sales) OVER one - 1 AS y, x - avg(x) OVER one AS x, max(x) OVER one > min(x) OVER one AS varies
    FROM pairs WHERE x IS NOT NULL
    WINDOW one AS (PARTITION BY city_id, channel, factor)
    QUALIFY avg(sales) OVER one > 0
)
SELECT channel, factor, count(*) AS used_rows, CASE WHEN bool_or(varies) THEN regr_slope(y, x) END AS effect,
       CASE WHEN bool_or(varies) THEN corr(y, x) END AS correlation
FROM centred
GROUP BY channel, factor
