SELECT exam_id, item_id, points::DOUBLE AS points, unit, item_name, count(row_no) AS n
FROM question LEFT JOIN (SELECT * FROM reply WHERE marked) USING (exam_id, item_id)
WHERE unit IS NOT NULL
GROUP BY ALL
