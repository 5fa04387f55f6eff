SELECT country AS origin, cmd, yr, label AS new_export
FROM discovery_labels WHERE kind = 'advantage' AND NOT failed
