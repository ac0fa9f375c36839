-- The first row of each gene and accession.
SELECT *
FROM gene2accession
QUALIFY line_no = min(line_no) OVER (PARTITION BY gene_id, protein_accession_version)
