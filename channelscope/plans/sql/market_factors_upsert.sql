-- The latest revision of the external factors per week and city.
SELECT week_start, city_id, record_id, avg_temp_c, rainfall_mm, fuel_price, consumer_confidence,
       promo_intensity, festival, recorded_at
FROM market_factors
QUALIFY row_number() OVER (PARTITION BY week_start, city_id ORDER BY recorded_at DESC, record_id DESC) = 1
