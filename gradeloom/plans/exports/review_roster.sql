SELECT exam_id, row_no, first_name, last_name, keycode, candidate_id || '@student.example' AS email
FROM (
    FROM readable_upload
    WHERE list_has_all(header, ['Referentie', 'Voornaam', 'Achternaam', 'Sleutelcode', 'Cijfer'])
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
) JOIN export_record USING (upload_id)
WHERE is_valid
