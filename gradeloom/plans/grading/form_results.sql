SELECT exam_id, form, count(grade) AS n_candidates, count(*) FILTER (grade >= 5.5) AS n_passed,
       100 * n_passed / nullif(n_candidates, 0) AS pass_pct, avg(grade) AS mean_grade
FROM graded
GROUP BY exam_id, form
