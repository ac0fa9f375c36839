-- The ends and combined score of every link.
SELECT protein1, protein2, combined_score FROM string_links
