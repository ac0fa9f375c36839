-- Accessions with the prefix of their naming system.
SELECT entry, 'UniProtKB_' || entry AS protein_id FROM uniprot
