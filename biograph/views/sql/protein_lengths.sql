-- Three columns of the protein feed.
SELECT entry, gene_names_primary, seq_length FROM uniprot
