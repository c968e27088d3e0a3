-- uses: core_mql core_closed_deals
WITH contacts AS (
    FROM core_mql
    QUALIFY row_number() OVER (PARTITION BY mql_id ORDER BY first_contact_date NULLS LAST, origin NULLS LAST) = 1
), wins AS (SELECT mql_id, min(won_date) AS won_at FROM core_closed_deals GROUP BY 1)
SELECT coalesce(origin, 'unknown') AS origin, date_trunc('quarter', first_contact_date)::DATE AS quarter,
       count(*) AS leads, count(wins.mql_id) AS won_leads, won_leads / leads * 100 AS conversion_pct,
       median(won_at::DATE - first_contact_date::DATE) AS median_days_to_win
FROM contacts LEFT JOIN wins USING (mql_id) GROUP BY 1, 2
