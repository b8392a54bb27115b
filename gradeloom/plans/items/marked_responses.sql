SELECT exam_id, row_no, candidate_id, item_id, response, points::DOUBLE AS points
FROM reply
WHERE marked
