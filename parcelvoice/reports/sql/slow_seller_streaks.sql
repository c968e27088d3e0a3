-- uses: item_facts
WITH slow AS (
    SELECT seller_id, date_trunc('month', shipping_limit_date)::DATE AS m, count(*) AS n, sum(shipped_late) AS late
    FROM item_facts WHERE seller_id <> '' GROUP BY 1, 2 HAVING late * 5 >= n
), runs AS (
    SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY seller_id ORDER BY m) AS run FROM slow
)
SELECT seller_id, min(m) AS first_month, max(m) AS last_month, count(*)::INT AS months,
       sum(n)::BIGINT AS item_count, sum(late)::BIGINT AS late_items
FROM runs GROUP BY seller_id, run HAVING count(*) >= 3
