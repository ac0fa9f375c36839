-- How each corrected table differs from its legacy form, as bags of whole rows.
-- uses: ctd_target_disease ctd_target_disease_compat disgenet_target_disease
-- uses: disgenet_target_disease_compat jensenlab_target_disease jensenlab_target_disease_compat
-- uses: ttd_target_disease ttd_target_disease_compat biogrid_target_target
-- uses: biogrid_target_target_compat pathwaycommons_target_target
-- uses: pathwaycommons_target_target_compat string_target_target string_target_target_compat
SELECT *, compat_rows - corrected_rows + only_corrected AS only_compat
FROM (
    SELECT 'ctd_target_disease', (SELECT count(*) FROM ctd_target_disease),
        (SELECT count(*) FROM ctd_target_disease_compat), count(*)
    FROM (FROM ctd_target_disease EXCEPT ALL FROM ctd_target_disease_compat)
    UNION ALL
    SELECT 'disgenet_target_disease', (SELECT count(*) FROM disgenet_target_disease),
        (SELECT count(*) FROM disgenet_target_disease_compat), count(*)
    FROM (FROM disgenet_target_disease EXCEPT ALL FROM disgenet_target_disease_compat)
    UNION ALL
    SELECT 'jensenlab_target_disease', (SELECT count(*) FROM jensenlab_target_disease),
        (SELECT count(*) FROM jensenlab_target_disease_compat), count(*)
    FROM (FROM jensenlab_target_disease EXCEPT ALL FROM jensenlab_target_disease_compat)
    UNION ALL
    SELECT 'ttd_target_disease', (SELECT count(*) FROM ttd_target_disease),
        (SELECT count(*) FROM ttd_target_disease_compat), count(*)
    FROM (FROM ttd_target_disease EXCEPT ALL FROM ttd_target_disease_compat)
    UNION ALL
    SELECT 'biogrid_target_target', (SELECT count(*) FROM biogrid_target_target),
        (SELECT count(*) FROM biogrid_target_target_compat), count(*)
    FROM (FROM biogrid_target_target EXCEPT ALL FROM biogrid_target_target_compat)
    UNION ALL
    SELECT 'pathwaycommons_target_target', (SELECT count(*) FROM pathwaycommons_target_target),
        (SELECT count(*) FROM pathwaycommons_target_target_compat), count(*)
    FROM (FROM pathwaycommons_target_target EXCEPT ALL FROM pathwaycommons_target_target_compat)
    UNION ALL
    SELECT 'string_target_target', (SELECT count(*) FROM string_target_target),
        (SELECT count(*) FROM string_target_target_compat), count(*)
    FROM (FROM string_target_target EXCEPT ALL FROM string_target_target_compat)
) AS counts(table_name, corrected_rows, compat_rows, only_corrected)
