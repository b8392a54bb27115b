WITH boundary AS (
    SELECT exam_id, whole_grade, least(whole_grade + 0.5, 10) AS top,
           max_points::DOUBLE * ((least(top, 5.5) - 1) * cut_pct
                                 + greatest(top - 5.5, 0) * (100 - cut_pct)) / 450 AS points_to
    FROM (SELECT *, unnest(range(1, 11))::INTEGER AS whole_grade FROM main_form)
    JOIN cut USING (exam_id)
    WHERE max_points > 0
)
SELECT exam_id, whole_grade,
       lag(points_to, 1, 0) OVER (PARTITION BY exam_id ORDER BY whole_grade) AS points_from,
       points_to
FROM boundary
