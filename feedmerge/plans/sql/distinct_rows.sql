-- Staged application rows without exact repeats.
SELECT DISTINCT * FROM current_applications
