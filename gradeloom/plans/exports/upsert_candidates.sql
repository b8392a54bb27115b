SELECT exam_id, candidate_id, row_no, first_name, last_name, gender, keycode,
       points::DOUBLE AS points, max_points::DOUBLE AS max_points, outcome
FROM candidate
