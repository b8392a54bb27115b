SELECT exam_id, candidate_id, points::DOUBLE AS points, max_points::DOUBLE AS max_points,
       grade, whole_grade, grade >= 5.5 AS passed
FROM graded
