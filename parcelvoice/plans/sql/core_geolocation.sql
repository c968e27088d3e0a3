-- uses: parsed_numbers
SELECT geolocation_zip_code_prefix, a.number AS geolocation_lat, o.number AS geolocation_lng,
       geolocation_city, geolocation_state
FROM raw_geolocation g
JOIN parsed_numbers a ON a.raw_value = g.geolocation_lat AND a.number IS NOT NULL
JOIN parsed_numbers o ON o.raw_value = g.geolocation_lng AND o.number IS NOT NULL
