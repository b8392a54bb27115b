-- The uploads cut into records and cells, and what loading each sound one gives.
upload AS (
    SELECT upload_id, exam_id, uploaded_at, nullif(file_name, '') AS file_name,
           md5(bytes) AS digest, regexp_replace(TRY(decode(bytes)), '^\x{FEFF}', '') AS text
    FROM (SELECT *, coalesce(csv_bytes, ''::BLOB) AS bytes FROM uploads)
),
export_line AS (
    SELECT upload_id, row_no, [
        nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS cells
    FROM (
        SELECT upload_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
        FROM (
            SELECT upload_id, regexp_extract_all(text, '(?:[^"\r\n]+|"[^"]*")+') AS lines
            FROM upload
            WHERE regexp_full_match(text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*)(?:,|\r?\n))*')
        )
    )
),
export_column AS (
    SELECT upload_id, generate_subscripts(cells, 1) AS place, coalesce(unnest(cells), '') AS name
    FROM export_line WHERE row_no = 0
),
export_cell AS (
    SELECT upload_id, row_no, name, cell
    FROM (
        SELECT upload_id, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
        FROM export_line WHERE row_no > 0
    ) LEFT JOIN export_column USING (upload_id, place)
),
export_number AS (
    SELECT upload_id, row_no, name,
           TRY_CAST(replace(trim(cell, ' '), ',', '.') AS DECIMAL(30, 4)) AS value
    FROM export_cell WHERE regexp_full_match(cell, ' *[+-]?[0-9]{1,8}([.,][0-9]+)? *')
),
export_record AS (
    SELECT upload_id, row_no, bool_or(name IS NULL) AS is_too_long,
           max(cell) FILTER (name = 'Referentie') AS candidate_id,
           max(cell) FILTER (name = 'Voornaam') AS first_name,
           max(cell) FILTER (name = 'Achternaam') AS last_name,
           max(cell) FILTER (name = 'Sleutelcode') AS keycode,
           max(cell) FILTER (name = 'Toetsformulier') AS form,
           max(cell) FILTER (name = 'Cijfer') IS DISTINCT FROM 'Ongeldig' AS is_valid
    FROM export_cell GROUP BY upload_id, row_no
),
export_item AS (
    SELECT upload_id, name[5:] AS suffix FROM export_column WHERE name LIKE 'Naam [_%]'
),
readable_upload AS (
    SELECT upload_id, exam_id, uploaded_at, digest, list(name) AS header
    FROM upload JOIN export_column USING (upload_id)
    ANTI JOIN (FROM export_record WHERE is_too_long OR candidate_id IS NULL) USING (upload_id)
    GROUP BY ALL HAVING count(DISTINCT name) = count(*)
),
sound_upload AS (
    SELECT * EXCLUDE (header) FROM readable_upload
    ANTI JOIN (
        -- The fields that every item must have.
        FROM (
            SELECT upload_id, unnest([
                'Totaalscore', 'Sleutel', 'Itemtype', 'Scoretype', 'Daadwerkelijke markering',
                'Reactie', 'Weergavetijd', 'Gepresenteerde volgorde', 'Nagekeken'
            ]) || suffix AS name
            FROM export_item
        ) ANTI JOIN export_column USING (upload_id, name)
    ) USING (upload_id)
    -- The columns that every export must have.
    WHERE list_has_all(header, [
        'Referentie', 'Voornaam', 'Achternaam', 'Geslacht', 'Sleutelcode',
        'Daadwerkelijke markering', 'Totaalscore', 'Cijfer', 'Toetsformulier', 'Toets', 'Centrum',
        'Onderwerp'
    ])
),
loaded_upload AS (
    SELECT sound_upload.*, coalesce(people, 0) AS n_candidates, coalesce(forms, 0) AS n_forms,
           CASE WHEN any_valid THEN coalesce(declared, 0) ELSE 0 END AS n_items,
           coalesce(records * declared, 0) AS n_responses, coalesce(marks, 0) AS n_marked,
           coalesce(totals, 0)::DOUBLE AS candidate_points,
           coalesce(earned, 0)::DOUBLE AS response_points
    FROM sound_upload
    LEFT JOIN (
        SELECT upload_id, count(*) AS records, count(DISTINCT candidate_id) AS people,
               count(DISTINCT coalesce(form, '')) AS forms, bool_or(is_valid) AS any_valid
        FROM export_record GROUP BY ALL
    ) USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, count(*) AS declared FROM export_item GROUP BY ALL
    ) USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, count(*) AS marks FROM export_cell JOIN export_item USING (upload_id)
        WHERE name = 'Nagekeken' || suffix AND cell = 'Ja' GROUP BY ALL
    ) USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, sum(value) AS earned FROM export_number JOIN export_item USING (upload_id)
        WHERE name = 'Daadwerkelijke markering' || suffix GROUP BY ALL
    ) USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, sum(value) AS totals FROM export_number
        JOIN (
            SELECT upload_id, max(row_no) AS row_no
            FROM export_record GROUP BY upload_id, candidate_id
        ) USING (upload_id, row_no)
        WHERE name = 'Daadwerkelijke markering' GROUP BY ALL
    ) USING (upload_id)
),
latest_upload AS (
    FROM loaded_upload
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
