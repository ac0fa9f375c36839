-- Every line with the format of its feed and its own number of fields.
-- uses: line_layouts
SELECT *, len(string_split(line_text, chr(9))) AS field_count
FROM (FROM disease_feed_lines UNION ALL BY NAME FROM interaction_feed_lines)
JOIN line_layouts USING (feed)
