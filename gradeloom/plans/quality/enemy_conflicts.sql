WITH pair AS (
    SELECT DISTINCT least(item_id, enemy_id) AS item_a, greatest(item_id, enemy_id) AS item_b
    FROM enemy_pairs
    WHERE item_id <> enemy_id
),
shown AS (
    SELECT DISTINCT exam_id, row_no, item_id FROM responses WHERE presented_order IS NOT NULL
)
SELECT a.exam_id, item_a, item_b, count(y.row_no) AS n_attempts
FROM pair
JOIN questions a ON a.item_id = item_a
JOIN questions b ON b.item_id = item_b AND b.exam_id = a.exam_id
LEFT JOIN shown x ON x.exam_id = a.exam_id AND x.item_id = item_a
LEFT JOIN shown y ON y.exam_id = a.exam_id AND y.item_id = item_b AND y.row_no = x.row_no
GROUP BY ALL
