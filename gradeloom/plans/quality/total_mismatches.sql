SELECT exam_id, row_no, candidate_id, points::DOUBLE AS points,
       coalesce(total, 0)::DOUBLE AS item_points,
       (points - coalesce(total, 0))::DOUBLE AS difference, coalesce(n, 0) AS n_responses
FROM (SELECT DISTINCT * FROM attempt)
LEFT JOIN (
    SELECT exam_id, row_no, sum(points) AS total, count(*) AS n
    FROM (SELECT DISTINCT * FROM reply)
    GROUP BY ALL
) USING (exam_id, row_no)
WHERE points IS DISTINCT FROM coalesce(total, 0)
