SELECT exam_id, candidate_id, first_name, last_name,
       row_number() OVER (
           PARTITION BY exam_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, candidate_id
       ) AS position
FROM graded
