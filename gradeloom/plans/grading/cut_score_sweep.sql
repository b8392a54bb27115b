SELECT exam_id, cut_pct, count(*) AS n_candidates, count(*) FILTER (grade >= 5.5) AS n_passed,
       100 * n_passed / n_candidates AS pass_pct, avg(grade) AS mean_grade
FROM (
    SELECT exam_id, cut_pct,
           round(1 + 4.5 * least(pct, cut_pct) / cut_pct
                   + 4.5 * greatest(pct - cut_pct, 0) / (100 - cut_pct), 9) AS grade
    FROM (
        SELECT exam_id, unnest(range(10, 100))::INTEGER AS cut_pct,
               100 * least(greatest(points, 0), max_points)::DOUBLE / max_points::DOUBLE AS pct
        FROM graded
        WHERE points IS NOT NULL AND max_points > 0
    )
)
GROUP BY exam_id, cut_pct
