SELECT exam_id, unit, count(*) AS n_items
FROM question
WHERE unit IS NOT NULL
GROUP BY exam_id, unit
