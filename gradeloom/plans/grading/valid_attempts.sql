SELECT exam_id, row_no, candidate_id, form, outcome,
       points::DOUBLE AS points, max_points::DOUBLE AS max_points
FROM attempt
WHERE is_valid
