SELECT country AS destination, cmd, yr, label AS new_import
FROM discovery_labels WHERE kind = 'imports' AND NOT failed
