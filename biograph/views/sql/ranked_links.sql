-- Each link's rank among those of its first protein, ties sharing the highest.
SELECT protein1, protein2, combined_score,
    CASE WHEN combined_score IS NOT NULL
        THEN count(combined_score) OVER (PARTITION BY protein1 ORDER BY combined_score)
    END AS score_rank
FROM string_links
