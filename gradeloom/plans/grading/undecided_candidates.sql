WITH pending AS (
    SELECT exam_id, row_no, count(*) AS n_waiting,
           sum(greatest(max_points - coalesce(points, 0), 0)) AS room
    FROM (SELECT DISTINCT * FROM reply WHERE NOT marked AND response IS NOT NULL)
    JOIN question USING (exam_id, item_id)
    GROUP BY ALL
),
best_case AS (
    SELECT *, 100 * least(points + room, max_points)::DOUBLE / max_points::DOUBLE AS pct
    FROM graded JOIN pending USING (exam_id, row_no)
    WHERE grade < 5.5
)
SELECT exam_id, candidate_id, n_waiting, room::DOUBLE AS open_points, grade,
       round(5.5 + 4.5 * (pct - cut_pct) / (100 - cut_pct), 9) AS best_grade
FROM best_case
WHERE best_grade >= 5.5
