-- The scored links with bare protein ids.
SELECT split_part(protein1, '.', -1) AS protein1, split_part(protein2, '.', -1) AS protein2,
    combined_score
FROM string_links
