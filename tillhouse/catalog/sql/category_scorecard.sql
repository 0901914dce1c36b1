SELECT category, count(barcode) AS products, count(barcode) FILTER (nutri_grade IN ('a', 'b')) AS grade_a_or_b,
       count(barcode) FILTER (high_risk_additives > 0) AS with_high_risk_additives,
       (round(avg(10 * health_score)) / 10)::DECIMAL(12, 1) AS avg_score,
       (round(avg(10 * health_score) FILTER (organic)) / 10)::DECIMAL(12, 1) AS avg_score_organic,
       (round(avg(10 * health_score) FILTER (NOT organic)) / 10)::DECIMAL(12, 1) AS avg_score_conventional
FROM products
GROUP BY category
