-- uses: core_geolocation
WITH points(zip_prefix, y, x) AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM core_geolocation
)
SELECT zip_prefix, count(*) AS point_count, median(y) AS lat, median(x) AS lng
FROM points
WHERE zip_prefix <> '' AND NOT (y = 0 AND x = 0) AND y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180
GROUP BY 1
