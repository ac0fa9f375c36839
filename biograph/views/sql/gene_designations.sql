-- The official name and the other designations as one list.
SELECT gene_id, full_name || '|' || other_designations AS designations FROM gene_info
