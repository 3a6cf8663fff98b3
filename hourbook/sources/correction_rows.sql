-- Each correction once, with missing markers as null.
SELECT DISTINCT * REPLACE (if(entry_label IN $missing_markers, NULL, entry_label) AS entry_label)
FROM entry_corrections
