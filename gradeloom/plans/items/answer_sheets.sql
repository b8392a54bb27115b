SELECT exam_id, candidate_id,
       row_number() OVER (
           PARTITION BY exam_id, candidate_id ORDER BY item_pos, item_id, row_no
       ) AS position,
       row_no, item_id, item_name, response, answer_key,
       points::DOUBLE AS points, max_points::DOUBLE AS max_points
FROM answer
