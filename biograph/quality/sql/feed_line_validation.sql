-- Each file's lines, counted by how they fit its layout.
-- uses: all_lines
SELECT feed, file_name, count(*) AS total_lines,
    count(*) FILTER (line_no < first_data_line) AS head_lines,
    count(*) FILTER (line_no >= first_data_line AND line_text = '') AS blank_lines,
    count(*) FILTER (is_data AND field_count = width) AS complete_lines,
    count(*) FILTER (is_data AND field_count < width AND lenient) AS padded_lines,
    total_lines - head_lines - blank_lines - complete_lines - padded_lines AS rejected_lines
FROM (SELECT *, line_no >= first_data_line AND line_text <> '' AS is_data FROM all_lines)
GROUP BY feed, file_name
