-- The channel edges.
-- uses: channel_evidence alias_lookup
SELECT gene_symbol, source, confidence, type, replace(disease_id, ':', '_') AS disease_id, gene_id
FROM channel_evidence
LEFT JOIN alias_lookup USING (gene_symbol)
