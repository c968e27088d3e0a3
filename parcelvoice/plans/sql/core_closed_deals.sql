-- uses: normalize_timestamps parsed_numbers
SELECT mql_id, seller_id, sdr_id, sr_id, t.parsed_at AS won_date, nullif(d.business_segment, '') AS business_segment,
       nullif(d.lead_type, '') AS lead_type, nullif(d.business_type, '') AS business_type,
       r.number AS declared_monthly_revenue
FROM raw_closed_deals d
LEFT JOIN normalize_timestamps t ON t.raw_value = d.won_date
LEFT JOIN parsed_numbers r ON r.raw_value = nullif(d.declared_monthly_revenue, '')
WHERE (t.raw_value IS NULL OR t.parsed_at IS NOT NULL) AND (r.raw_value IS NULL OR r.number IS NOT NULL)
