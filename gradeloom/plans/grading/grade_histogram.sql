SELECT exam_id, whole_grade, count(candidate_id) AS n
FROM (SELECT exam_id, unnest(range(1, 11))::INTEGER AS whole_grade FROM cut)
LEFT JOIN graded USING (exam_id, whole_grade)
GROUP BY ALL
