-- The rows and diseases of each gene-disease table.
-- uses: ctd_target_disease disgenet_target_disease jensenlab_target_disease
-- uses: psygene_target_disease ttd_target_disease
SELECT *
FROM (
    SELECT 'ctd_target_disease', count(*), count(DISTINCT disease_id)
    FROM ctd_target_disease
    UNION ALL
    SELECT 'disgenet_target_disease', count(*), count(DISTINCT disease_id)
    FROM disgenet_target_disease
    UNION ALL
    SELECT 'jensenlab_target_disease', count(*), count(DISTINCT disease_id)
    FROM jensenlab_target_disease
    UNION ALL
    SELECT 'psygene_target_disease', count(*), count(DISTINCT disease_id)
    FROM psygene_target_disease
    UNION ALL
    SELECT 'ttd_target_disease', count(*), count(DISTINCT disease_id)
    FROM ttd_target_disease
) AS counts(table_name, row_count, disease_count)
