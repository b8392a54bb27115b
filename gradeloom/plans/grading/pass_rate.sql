SELECT exam_id, n_candidates, n_passed, pass_pct FROM exam_result
