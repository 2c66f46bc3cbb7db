-- Weekly competitor aggregates per channel key and normalised brand, one row per signal_id.
WITH u AS (
    SELECT * FROM competitor_signals
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY captured_at) = 1
), s AS (
    SELECT week_start,
           CASE lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                WHEN 'e commerce' THEN 'ecommerce' WHEN 'general trade' THEN 'general_trade'
                WHEN 'horeca' THEN 'horeca' WHEN 'modern trade' THEN 'modern_trade'
                WHEN 'q commerce' THEN 'qcommerce' END AS channel,
           lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand,
           mentions_count, share_of_voice, sentiment_score
    FROM u
)
SELECT week_start, channel, brand, count(*) AS signals,
       CAST(coalesce(sum(mentions_count), 0) AS BIGINT) AS mentions,
       avg(share_of_voice) AS mean_share_of_voice, avg(sentiment_score) AS mean_sentiment
FROM s
WHERE week_start IS NOT NULL AND channel IS NOT NULL AND brand IS NOT NULL AND brand <> ''
GROUP BY 1, 2, 3
