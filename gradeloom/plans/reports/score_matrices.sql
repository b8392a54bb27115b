WITH sitting AS (SELECT DISTINCT exam_id, row_no, candidate_id, outcome, points FROM attempt),
mark AS (
    SELECT DISTINCT exam_id, row_no, item_id, coalesce(points, 0)::DOUBLE AS earned
    FROM reply WHERE marked
)
SELECT exam_id, row_no, candidate_id, outcome, points::DOUBLE AS points,
       coalesce(list(earned ORDER BY item_pos, item_id) FILTER (item_id IS NOT NULL), [])
           AS item_points
FROM sitting LEFT JOIN question USING (exam_id) LEFT JOIN mark USING (exam_id, row_no, item_id)
GROUP BY ALL
