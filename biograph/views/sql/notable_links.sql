-- The links that pass the default filter.
SELECT protein1, protein2, combined_score
FROM string_links
WHERE (combined_score >= 700 AND experiments > 0)
    OR (curated >= 500 AND textmining = 0)
    OR (combined_score IN (150, 400, 999) AND coexpression <> 0)
