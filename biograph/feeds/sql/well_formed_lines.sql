-- The well-formed data lines, with their fields unquoted in the list f.
-- uses: all_lines
SELECT feed, file_name, line_no,
    [
        CASE WHEN NOT (lenient AND field IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        )) THEN field END
        FOR field IN [
            CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"') ELSE piece END
            FOR piece IN string_split(line_text, chr(9))
        ]
    ] AS f
FROM all_lines
WHERE line_no >= first_data_line AND line_text <> ''
    AND (field_count = width OR (lenient AND field_count < width))
