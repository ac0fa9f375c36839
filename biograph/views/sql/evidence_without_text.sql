-- The evidence without its sentences.
SELECT * EXCLUDE (sentence) FROM gene_disease_network
