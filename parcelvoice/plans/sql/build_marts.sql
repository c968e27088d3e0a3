-- uses: mart_review_sentiment mart_delivery_impact mart_product_seller_quality mart_regional_logistics
SELECT mart_name, 'built' AS status, row_count, coalesce(total, 0)::BIGINT AS check_total
FROM (
    SELECT 'mart_review_sentiment', count(*), sum(review_score) FROM mart_review_sentiment
    UNION ALL SELECT 'mart_delivery_impact', count(*), sum(review_score) FROM mart_delivery_impact
    UNION ALL SELECT 'mart_product_seller_quality', count(*), sum(review_score) FROM mart_product_seller_quality
    UNION ALL SELECT 'mart_regional_logistics', count(*), sum(total_orders) FROM mart_regional_logistics
) AS marts(mart_name, row_count, total)
