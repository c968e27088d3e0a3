-- uses: mart_delivery_impact
SELECT CASE WHEN actual_delivery_date IS NULL THEN 'unknown' WHEN days_delay >= 8 THEN 'late_8_plus'
            WHEN days_delay >= 4 THEN 'late_4_7' WHEN days_delay >= 1 THEN 'late_1_3' WHEN days_delay = 0 THEN 'on_day'
            WHEN days_delay >= -7 THEN 'early_1_7' ELSE 'early_8_plus' END AS delay_band,
       count(*) AS row_count, count(*) FILTER (review_score BETWEEN 1 AND 5) AS rated_rows,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_score,
       count(*) FILTER (review_score IN (1, 2)) / nullif(rated_rows, 0) * 100 AS low_score_pct,
       avg(seller_handling_days) AS avg_handling_days, avg(carrier_transit_days) AS avg_transit_days
FROM mart_delivery_impact GROUP BY 1
