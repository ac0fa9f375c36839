-- The uniquely lowest report on each ordered pair.
-- uses: human_reports
SELECT * EXCLUDE (score_text, curated_at, as_text)
FROM (
    SELECT *, EXISTS (
        FROM biogrid
        WHERE NOT regexp_full_match(
            biogrid.score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        )
    ) AS as_text
    FROM human_reports
    WHERE score_text IS NOT NULL
)
QUALIFY count(*) OVER (
    PARTITION BY gene_id_1, gene_id_2
    ORDER BY CASE WHEN as_text THEN score_text END, CASE WHEN NOT as_text THEN score END
) = 1
