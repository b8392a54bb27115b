SELECT md5(csv_bytes) AS digest, octet_length(csv_bytes) AS n_bytes, count(*) AS n_uploads,
       count(DISTINCT exam_id) AS n_exams, min(upload_id) AS first_upload_id
FROM uploads
WHERE csv_bytes IS NOT NULL
GROUP BY csv_bytes
