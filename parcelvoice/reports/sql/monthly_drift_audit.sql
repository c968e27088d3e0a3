-- uses: order_facts item_facts
WITH observed AS (
    SELECT measure, date_trunc('month', purchased_at)::DATE AS bought, x
    FROM (SELECT purchased_at, unnest(['price', 'freight_value']) AS measure, unnest([price, freight_value]) AS x
          FROM item_facts JOIN order_facts USING (order_id)
          UNION ALL
          SELECT purchased_at, unnest(['review_score', 'delivery_days', 'days_delay']),
                 unnest([review_score, delivery_days, days_delay])
          FROM order_facts)
    WHERE x IS NOT NULL
), steps AS (
    SELECT measure, month, count(*) FILTER (bought = month) OVER whole AS n, count(*) FILTER (bought < month) OVER whole AS m,
           count(*) FILTER (bought = month) OVER up_to AS own, count(*) FILTER (bought < month) OVER up_to AS baseline
    FROM (SELECT DISTINCT measure, bought AS month FROM observed) JOIN observed USING (measure)
    WHERE bought BETWEEN month - INTERVAL 12 MONTH AND month
    WINDOW whole AS (PARTITION BY measure, month), up_to AS (PARTITION BY measure, month ORDER BY x)
)
SELECT measure, month, n AS value_count, m AS baseline_count, max(abs(own / n - baseline / nullif(m, 0))) AS distance,
       coalesce(distance > 0.05 + 1.36 * sqrt((n + m) / (n * nullif(m, 0))), false) AS drifted
FROM steps GROUP BY measure, month, n, m
