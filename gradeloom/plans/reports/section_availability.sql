SELECT exam_id,
       exam_id IN (SELECT exam_id FROM question WHERE unit IS NOT NULL) AS has_units,
       exam_id IN (SELECT exam_id FROM answer WHERE learning_goal IS NOT NULL) AS has_goals
FROM exams
