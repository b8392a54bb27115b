SELECT exam_id, upload_id, n_candidates, n_forms, n_items, n_responses, n_marked, candidate_points,
       response_points
FROM latest_upload
