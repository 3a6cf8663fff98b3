SELECT
    translate(entry_label, $ASCII_CASE) AS label_key,
    count(*) AS estimated_entries,
    CAST(sum(count(*)) OVER () AS BIGINT) AS labelled_entries
FROM $cleaned_entries
WHERE entry_label <> ''
GROUP BY label_key
QUALIFY estimated_entries >= 0.005 * labelled_entries
