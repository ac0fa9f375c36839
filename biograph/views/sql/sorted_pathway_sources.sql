-- Each pathway line's sources in sorted order.
-- uses: well_formed_lines
SELECT file_name, line_no, array_to_string(list_sort(string_split(f[4], ';')), '|') AS sources
FROM well_formed_lines
WHERE feed = 'pathwaycommons'
