-- uses: core_order_items
SELECT order_id, round_even(freight / (prices + 1e-4) * 100 * 100, 0) / 100 AS freight_value_pct
FROM (SELECT order_id, sum(freight_value) AS freight, nullif(sum(price), -1e-4) AS prices
      FROM core_order_items GROUP BY ALL)
