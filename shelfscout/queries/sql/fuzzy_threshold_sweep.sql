-- with asked = graded_pairs
-- with compared_pairs = graded_names
SELECT threshold_pct::INTEGER AS threshold_pct,
       count(*) FILTER (similarity >= threshold_pct / 100) AS accepted,
       count(*) FILTER (similarity >= threshold_pct / 100 AND gain >= 2) AS accepted_relevant,
       accepted_relevant / nullif(accepted, 0) AS "precision",
       accepted_relevant / nullif(count(*) FILTER (gain >= 2), 0) AS recall
FROM generate_series(10, 90, 10) AS thresholds (threshold_pct)
LEFT JOIN (SELECT * FROM graded_pairs JOIN products USING (id)
    LEFT JOIN similarities USING (q, name))
    ON true
GROUP BY thresholds.threshold_pct
