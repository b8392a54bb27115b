WITH invalid AS (
    SELECT DISTINCT exam_id, row_no FROM attempt WHERE NOT is_valid
),
standing AS (
    SELECT exam_id, candidate_id, max(row_no) AS row_no FROM attempt WHERE is_valid GROUP BY ALL
),
remaining_mark AS (
    SELECT * FROM reply ANTI JOIN invalid USING (exam_id, row_no) WHERE marked
),
cleaned AS (
    SELECT exam_id, count(grade) AS n, 100 * count(*) FILTER (grade >= 5.5) / nullif(n, 0) AS pct
    FROM standing
    JOIN attempt_grade USING (exam_id, row_no)
    SEMI JOIN remaining_mark USING (exam_id, candidate_id)
    GROUP BY exam_id
)
SELECT exam_id, n_invalid, coalesce(n_candidates, 0) AS n_with, pass_pct AS pass_pct_with,
       coalesce(n, 0) AS n_without, pct AS pass_pct_without
FROM (SELECT exam_id, count(*) AS n_invalid FROM invalid GROUP BY ALL)
LEFT JOIN exam_result USING (exam_id)
LEFT JOIN cleaned USING (exam_id)
