SELECT exam_id, item_id, points::DOUBLE AS points, item_name, count(row_no) AS n
FROM question LEFT JOIN (SELECT * FROM reply WHERE marked) USING (exam_id, item_id)
GROUP BY ALL
