SELECT exam_id, n_graded, n_candidates, n_passed, pass_pct FROM exam_result
