WITH formats (folder, width, required, id_fields) AS (
    VALUES ('activity', 4, 4, []), ('newmetadata', 2, 2, [2]),
           ('notification_clicks', 3, 2, [1]), ('notification_actor', 2, 2, [1, 2])
)
SELECT folder, file_name, line_no,
       CASE WHEN width IS NULL THEN 'unknown_folder'
            WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN len(fields) <> width THEN 'field_count'
            WHEN list_count(fields[:required]) < required THEN 'missing_value'
            WHEN list_count(list_select(ids, id_fields)) < len(id_fields) THEN 'bad_id'
       END AS reason,
       line_text
FROM parsed_lines LEFT JOIN formats USING (folder)
WHERE reason IS NOT NULL
