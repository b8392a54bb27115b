SELECT exam_id, form, test_name, max_points::DOUBLE AS max_points, cut_pct,
       max_points::DOUBLE * cut_pct / 100 AS pass_points, 2 * cut_pct - 100 AS guess_pct, pass_pct
FROM main_form
LEFT JOIN cut USING (exam_id)
LEFT JOIN exam_result USING (exam_id)
