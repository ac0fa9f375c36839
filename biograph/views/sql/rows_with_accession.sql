-- The accession rows that name a protein.
SELECT * FROM gene2accession WHERE protein_accession_version <> '-'
