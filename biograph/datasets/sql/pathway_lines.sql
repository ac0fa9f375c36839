-- The lines of the pathway feed.
-- uses: well_formed_lines
SELECT f[1] AS participant_a, f[3] AS participant_b, f[2] AS association_type, f[4] AS source,
    f[5] AS pubmed_evidence
FROM well_formed_lines
WHERE feed = 'pathwaycommons'
