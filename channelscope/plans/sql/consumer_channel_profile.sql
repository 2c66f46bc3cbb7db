-- Per city survey profile: customers, channel counts, shares and purchase frequency,
-- price sensitivity, exact median income and age shares, one row per response_id.
WITH r AS (
    SELECT * FROM consumer_survey
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY surveyed_at) = 1
), n AS (
    SELECT city_id, customer_id, coalesce(purchase_frequency, 0) AS freq, income_level,
           CASE lower(regexp_replace(preferred_channel, '^\s+|\s+$', '', 'g'))
                WHEN 'e-commerce' THEN 'ecommerce'
                WHEN 'general trade' THEN 'general_trade'
                WHEN 'horeca' THEN 'horeca'
                WHEN 'modern trade' THEN 'modern_trade'
                WHEN 'q-commerce' THEN 'qcommerce' END AS ch,
           lower(regexp_replace(price_sensitivity, '^\s+|\s+$', '', 'g')) = 'high' AS high,
           regexp_replace(age_group, '^\s+|\s+$', '', 'g') AS age
    FROM r WHERE city_id IS NOT NULL
), agg AS (
    SELECT city_id, count(DISTINCT customer_id) AS uc, count(customer_id) AS answers,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND ch = 'ecommerce') AS c_ecommerce,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND ch = 'general_trade') AS c_general_trade,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND ch = 'horeca') AS c_horeca,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND ch = 'modern_trade') AS c_modern_trade,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND ch = 'qcommerce') AS c_qcommerce,
           coalesce(sum(freq) FILTER (WHERE ch = 'ecommerce'), 0) AS f_ecommerce,
           coalesce(sum(freq) FILTER (WHERE ch = 'general_trade'), 0) AS f_general_trade,
           coalesce(sum(freq) FILTER (WHERE ch = 'horeca'), 0) AS f_horeca,
           coalesce(sum(freq) FILTER (WHERE ch = 'modern_trade'), 0) AS f_modern_trade,
           coalesce(sum(freq) FILTER (WHERE ch = 'qcommerce'), 0) AS f_qcommerce,
           coalesce(sum(freq), 0) AS total_freq,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND high) AS c_high,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND age = '18-25') AS a_18_25,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND age = '26-35') AS a_26_35,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND age = '36-45') AS a_36_45,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND age = '46-55') AS a_46_55,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND age = '55+') AS a_55_plus,
           median(income_level) AS median_income
    FROM n GROUP BY city_id
)
SELECT city_id, CAST(uc AS BIGINT) AS unique_customers,
       CAST(c_ecommerce AS BIGINT) AS customers_ecommerce,
       CAST(c_general_trade AS BIGINT) AS customers_general_trade,
       CAST(c_horeca AS BIGINT) AS customers_horeca,
       CAST(c_modern_trade AS BIGINT) AS customers_modern_trade,
       CAST(c_qcommerce AS BIGINT) AS customers_qcommerce,
       CAST(c_ecommerce AS DOUBLE) / uc AS share_ecommerce,
       CAST(c_general_trade AS DOUBLE) / uc AS share_general_trade,
       CAST(c_horeca AS DOUBLE) / uc AS share_horeca,
       CAST(c_modern_trade AS DOUBLE) / uc AS share_modern_trade,
       CAST(c_qcommerce AS DOUBLE) / uc AS share_qcommerce,
       CAST(f_ecommerce AS BIGINT) AS frequency_ecommerce,
       CAST(f_general_trade AS BIGINT) AS frequency_general_trade,
       CAST(f_horeca AS BIGINT) AS frequency_horeca,
       CAST(f_modern_trade AS BIGINT) AS frequency_modern_trade,
       CAST(f_qcommerce AS BIGINT) AS frequency_qcommerce,
       CAST(total_freq AS BIGINT) AS total_purchase_frequency,
       CAST(c_high AS DOUBLE) / uc AS high_sensitivity_share,
       CAST(median_income AS DOUBLE) AS median_income,
       CAST(a_18_25 AS DOUBLE) / uc AS age_18_25_share,
       CAST(a_26_35 AS DOUBLE) / uc AS age_26_35_share,
       CAST(a_36_45 AS DOUBLE) / uc AS age_36_45_share,
       CAST(a_46_55 AS DOUBLE) / uc AS age_46_55_share,
       CAST(a_55_plus AS DOUBLE) / uc AS age_55_plus_share
FROM agg
WHERE answers > 0
