-- Errors of each model's predictions by the month of the true rating.
SELECT p.model, CAST(date_trunc('month', r.rated_at) AS DATE) AS month, count(*) AS n,
       sqrt(avg((p.prediction - r.rating) * (p.prediction - r.rating))) AS rmse, avg(p.prediction - r.rating) AS bias
FROM ratings r
JOIN (SELECT DISTINCT * FROM rating_predictions WHERE prediction IS NOT NULL AND NOT isnan(prediction)) p USING (user_id, item_id)
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating BETWEEN 0.5 AND 5 AND r.rated_at IS NOT NULL
GROUP BY ALL
