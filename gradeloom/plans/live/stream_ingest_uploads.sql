SELECT digest, min(upload_id) AS first_upload_id, count(*) AS n_uploads, n_candidates, n_forms,
       n_items, n_responses, n_marked
FROM loaded_upload GROUP BY ALL
