-- uses: order_facts zip_centres
WITH RECURSIVE troubled AS (
    SELECT zip_prefix, lat, lng, count(*) AS n, sum(is_late) AS late
    FROM order_facts JOIN zip_centres ON zip_prefix = customer_zip
    WHERE is_late IS NOT NULL GROUP BY ALL HAVING n >= 5 AND late * 10 >= n
), links AS MATERIALIZED (
    SELECT a.zip_prefix AS here, b.zip_prefix AS there
    FROM troubled a JOIN troubled b ON 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) <= 40
), reached(origin, zip_prefix) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links ON here = zip_prefix
), zoned AS (SELECT zip_prefix, min(origin) AS zone_id FROM reached GROUP BY 1)
SELECT zip_prefix, zone_id, count(*) OVER w AS zone_zips, (sum(n) OVER w)::BIGINT AS zone_orders,
       (sum(late) OVER w)::BIGINT AS zone_late_orders
FROM zoned JOIN troubled USING (zip_prefix) WINDOW w AS (PARTITION BY zone_id)
