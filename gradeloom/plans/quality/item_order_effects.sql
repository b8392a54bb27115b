WITH shown AS (
    SELECT exam_id, item_id, presented_order,
           least(greatest(100 * coalesce(points, 0)::DOUBLE / max_points::DOUBLE, 0), 100) AS score,
           CASE WHEN response IS NULL THEN 100 ELSE 0 END AS skip,
           presented_order - avg(presented_order) OVER item AS d,
           min(presented_order) OVER item < max(presented_order) OVER item AS moved
    FROM (SELECT DISTINCT * FROM reply) JOIN question USING (exam_id, item_id)
    WHERE marked AND presented_order > 0 AND max_points > 0
    WINDOW item AS (PARTITION BY exam_id, item_id)
)
SELECT exam_id, count(*) AS n_responses, count(DISTINCT item_id) FILTER (moved) AS n_moved,
       round(sum(d * score) FILTER (moved) / sum(d * d) FILTER (moved), 9) AS score_slope,
       round(sum(d * skip) FILTER (moved) / sum(d * d) FILTER (moved), 9) AS skip_slope
FROM shown GROUP BY exam_id
