SELECT exam_id, item_id, row_number() OVER bar AS segment_no, unit, item_name, points, n,
       (sum(n) OVER bar - n)::BIGINT AS segment_start, segment_start + n / 2 AS label_at,
       round_even(points, 0)::INTEGER AS colour_index
FROM (
    SELECT exam_id, item_id, points::DOUBLE AS points, unit, item_name, count(row_no) AS n
    FROM question LEFT JOIN (SELECT * FROM reply WHERE marked) USING (exam_id, item_id)
    GROUP BY ALL
)
WINDOW bar AS (PARTITION BY exam_id, item_id ORDER BY points NULLS LAST)
