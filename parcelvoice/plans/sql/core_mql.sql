-- uses: normalize_timestamps
SELECT mql_id, t.parsed_at AS first_contact_date, landing_page_id, nullif(m.origin, '') AS origin
FROM raw_mql m LEFT JOIN normalize_timestamps t ON t.raw_value = m.first_contact_date
WHERE t.raw_value IS NULL OR t.parsed_at IS NOT NULL
