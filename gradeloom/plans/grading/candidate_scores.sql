SELECT exam_id, candidate_id, first_name, last_name,
       points::DOUBLE AS points, max_points::DOUBLE AS max_points,
       100 * (points * 10000)::DOUBLE / nullif(max_points * 10000, 0)::DOUBLE AS pct,
       row_number() OVER (
           PARTITION BY exam_id ORDER BY points DESC NULLS LAST, candidate_id
       ) AS position
FROM graded
