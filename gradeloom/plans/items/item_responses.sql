SELECT exam_id, row_no, candidate_id, item_id, points::DOUBLE AS points, marked,
       item_name, item_type, unit, learning_goal, max_points::DOUBLE AS max_points
FROM reply JOIN question USING (exam_id, item_id)
