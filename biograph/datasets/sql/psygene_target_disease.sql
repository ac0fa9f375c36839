-- The psychiatric edges.
-- uses: psychiatric_evidence
SELECT * EXCLUDE (disease_name) FROM psychiatric_evidence
