-- Weeks without sales lines between a city and channel's first week and the latest week of all.
WITH cur AS (
    SELECT * FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_ts DESC) = 1
), sold AS (
    SELECT city_id, replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '_') AS spelt,
           sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS week_start, sum(coalesce(sales, 0)) AS sales
    FROM cur
    WHERE sale_date IS NOT NULL AND city_id IS NOT NULL AND sale_date <> DATE '2023-01-01'
      AND lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) IN ('e commerce', 'general trade', 'horeca', 'modern trade', 'q commerce')
    GROUP BY ALL
), weeks AS (
    SELECT city_id, CASE spelt WHEN 'e_commerce' THEN 'ecommerce' WHEN 'q_commerce' THEN 'qcommerce' ELSE spelt END AS channel, week_start, sales
    FROM sold
), spans AS (
    SELECT city_id, channel, avg(sales) AS usual_sales,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM weeks), INTERVAL 7 DAY))::DATE AS week_start
    FROM weeks GROUP BY city_id, channel
), missing AS (
    SELECT *, week_start - CAST(7 * row_number() OVER (PARTITION BY city_id, channel ORDER BY week_start) AS INTEGER) AS island,
           (city_id, week_start) NOT IN (SELECT (city_id, week_start) FROM weeks) AS silent
    FROM spans ANTI JOIN weeks USING (city_id, channel, week_start)
)
SELECT city_id, channel, min(week_start) AS gap_start, max(week_start) AS gap_end, count(*) AS weeks,
       max(week_start) = (SELECT max(week_start) FROM weeks) AS still_open,
       count(*) FILTER (silent) AS city_silent_weeks, any_value(usual_sales) AS usual_sales
FROM missing
GROUP BY city_id, channel, island
