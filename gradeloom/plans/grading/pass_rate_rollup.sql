SELECT (3 - bit_count(grouping(centre, subject, test_name)))::INTEGER AS depth,
       centre, subject, test_name, count(*) AS n_candidates,
       count(*) FILTER (grade >= 5.5) AS n_passed, 100 * n_passed / n_candidates AS pass_pct,
       avg(grade) AS mean_grade
FROM graded
WHERE grade IS NOT NULL
GROUP BY ROLLUP (centre, subject, test_name)
HAVING count(*) > 0
