-- Each human gene's distinct accessions in feed order.
SELECT gene_id, string_agg(accession, '|' ORDER BY first_line) AS protein_accession
FROM (
    SELECT gene_id, protein_accession_version AS accession, min(line_no) AS first_line
    FROM gene2accession
    WHERE taxon = 9606 AND protein_accession_version <> '-'
    GROUP BY ALL
)
GROUP BY gene_id
