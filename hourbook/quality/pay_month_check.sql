SELECT
    line_id,
    logged_by,
    duration_minutes,
    CASE
        WHEN work_day < DATE '2025-06-01' THEN 'before'
        WHEN work_day < DATE '2025-07-01' THEN 'within'
        WHEN work_day IS NOT NULL THEN 'after'
        ELSE 'undated'
    END AS by_date,
    CASE
        WHEN list_has_any(regexp_split_to_array(label, '[^a-z]'), ['april', 'may', 'july'])
            THEN 'word'
        WHEN regexp_matches(label, 'april|may|july') THEN 'fragment'
        ELSE 'none'
    END AS by_label
FROM $sheet_lines
WHERE (by_date, by_label) <> ('within', 'none')
