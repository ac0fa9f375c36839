-- The highest-scored link of each protein.
SELECT DISTINCT ON (protein1) protein1, protein2, combined_score
FROM string_links
ORDER BY protein1, combined_score DESC NULLS LAST, protein2
