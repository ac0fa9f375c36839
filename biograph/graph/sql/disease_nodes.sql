-- One node per source and disease id.
-- uses: direct_evidence disgenet_target_disease jensenlab_target_disease channel_evidence
-- uses: psychiatric_evidence ttd_target_disease
WITH edges AS (
    SELECT 'ctd' AS origin, disease_id FROM direct_evidence
    UNION ALL SELECT 'disgenet', disease_id FROM disgenet_target_disease
    UNION ALL SELECT 'jensenlab', disease_id FROM jensenlab_target_disease
    UNION ALL SELECT 'psygene', disease_id FROM psychiatric_evidence
    UNION ALL SELECT 'ttd', disease_id FROM ttd_target_disease
), names AS (
    SELECT 'ctd' AS origin, disease_id, disease_name FROM direct_evidence
    UNION ALL SELECT 'disgenet', disease_id, nullif(disease_name, 'NA') FROM disease_attributes
    UNION ALL SELECT 'jensenlab', replace(disease_id, ':', '_'), disease_name FROM channel_evidence
    UNION ALL SELECT 'psygene', disease_id, disease_name FROM psychiatric_evidence
    UNION ALL SELECT 'ttd', disease_id, disease_name FROM ttd_target_disease
)
SELECT origin, disease_id, disease_name, edge_rows
FROM (SELECT *, count(*) AS edge_rows FROM edges WHERE disease_id <> '' GROUP BY ALL)
LEFT JOIN (
    SELECT origin, disease_id, min(disease_name) AS disease_name
    FROM names
    WHERE disease_name <> ''
    GROUP BY ALL
) USING (origin, disease_id)
