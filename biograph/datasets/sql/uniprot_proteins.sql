-- The protein table.
SELECT entry AS uniprot_id, entry_name AS uniprot_entry_name, protein_names AS protein_name,
    reviewed, seq_length AS length, gene_names_primary AS gene_symbol, pathway
FROM uniprot
