-- The gene table.
-- uses: gene_records registry_symbols accession_lists
SELECT gene_records.*, hgnc_id, protein_accession
FROM gene_records
LEFT JOIN registry_symbols USING (gene_symbol)
LEFT JOIN accession_lists USING (gene_id)
