-- One record per target, name and indication.
-- uses: named_targets indication_lines
SELECT named_targets.*, value AS phase, label
FROM named_targets
LEFT JOIN indication_lines USING (target)
