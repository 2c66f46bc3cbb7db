-- Per sales week: stored rows, rows arriving more than 7 days after their sale date, longest delay.
SELECT sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS week_start,
       count(*) AS arrivals,
       count(*) FILTER (WHERE epoch(load_ts) - epoch(CAST(sale_date AS TIMESTAMP)) > 7 * 86400) AS late_arrivals,
       CAST(floor(max(epoch(load_ts) - epoch(CAST(sale_date AS TIMESTAMP))) / 86400) AS BIGINT) AS max_delay_days
FROM retail_sales
WHERE sale_date IS NOT NULL
GROUP BY 1
