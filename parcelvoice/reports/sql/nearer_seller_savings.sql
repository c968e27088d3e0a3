-- uses: item_facts
WITH offers AS (
    SELECT DISTINCT product_id, lat, lng FROM item_facts JOIN zip_centres ON zip_prefix = seller_zip
), items AS (
    SELECT customer_state, distance_km, (
        SELECT min(2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)))
        FROM offers a WHERE a.product_id = i.product_id) AS nearest_km
    FROM item_facts i JOIN order_facts USING (order_id) JOIN zip_centres b ON b.zip_prefix = customer_zip
    WHERE distance_km IS NOT NULL AND product_id <> ''
)
SELECT customer_state, count(*) AS item_count, count(*) FILTER (distance_km - nearest_km > 100) AS improvable_items,
       avg(distance_km) AS avg_km, avg(nearest_km) AS avg_nearest_km
FROM items GROUP BY 1
