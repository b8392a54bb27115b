WITH bar AS (
    SELECT exam_id, item_id, 'unit_' || coalesce(unit, 'questions') AS chart
    FROM question SEMI JOIN exams USING (exam_id)
    QUALIFY unit IS NOT NULL OR count(unit) OVER (PARTITION BY exam_id) = 0
)
SELECT exam_id, chart, count(DISTINCT item_id) AS n_bars,
       count(DISTINCT (item_id, points)) FILTER (row_no IS NOT NULL) AS n_segments,
       count(row_no) AS n_counted
FROM bar LEFT JOIN answer USING (exam_id, item_id)
GROUP BY ALL
UNION ALL
SELECT exam_id, 'student_score', 10, count(DISTINCT whole_grade), count(grade)
FROM cut LEFT JOIN graded USING (exam_id)
GROUP BY exam_id
