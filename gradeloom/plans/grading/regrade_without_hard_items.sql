WITH struck AS (
    SELECT exam_id, item_id FROM score
    WHERE max_points > 0
    GROUP BY ALL
    HAVING 5 * sum(points) < sum(max_points)
),
loss AS (
    SELECT exam_id, row_no, count(*) AS n, sum(points) AS lost, sum(max_points) AS lost_max
    FROM score SEMI JOIN struck USING (exam_id, item_id)
    GROUP BY ALL
),
remainder AS (
    SELECT *, points - coalesce(lost, 0) AS p, max_points - coalesce(lost_max, 0) AS m,
           CASE WHEN p IS NOT NULL AND m > 0
                THEN 100 * least(greatest(p, 0), m)::DOUBLE / m::DOUBLE END AS pct
    FROM graded LEFT JOIN loss USING (exam_id, row_no)
)
SELECT exam_id, candidate_id, coalesce(n, 0) AS n_struck,
       p::DOUBLE AS new_points, m::DOUBLE AS new_max_points, grade,
       CASE WHEN pct IS NOT NULL
            THEN round(1 + 4.5 * least(pct, cut_pct) / cut_pct
                         + 4.5 * greatest(pct - cut_pct, 0) / (100 - cut_pct), 9) END AS new_grade
FROM remainder
