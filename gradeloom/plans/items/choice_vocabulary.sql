SELECT exam_id, choice, row_number() OVER (PARTITION BY exam_id ORDER BY choice) AS position
FROM pick
GROUP BY exam_id, choice
