-- uses: mart_product_seller_quality
WITH rated AS (
    SELECT *, avg(review_score) OVER (PARTITION BY product_category) AS category_avg_score
    FROM mart_product_seller_quality WHERE review_score BETWEEN 1 AND 5
), measured AS (
    SELECT *, 'photos' AS attribute, product_photos_qty AS measure, [0, 2, 4, 7] AS bounds FROM rated
    UNION ALL SELECT *, 'description', product_description_length, [0, 250, 500, 1000, 2000] FROM rated
    UNION ALL SELECT *, 'weight', product_weight_g, [0, 500, 2000, 10000] FROM rated
)
SELECT product_category, attribute, coalesce(list_max([b FOR b IN bounds IF b <= measure]), -1) AS band_from,
       count(*) AS row_count, count(DISTINCT product_id) AS product_count, avg(review_score) AS avg_score,
       any_value(category_avg_score) AS category_avg_score
FROM measured GROUP BY 1, 2, 3
