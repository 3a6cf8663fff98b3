WITH checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(
                trim(student_first, ' ') <> '' AND trim(student_last, ' ') <> '',
                NULL,
                'no_student'
            ),
            if(trim(logged_by, ' ') <> '', NULL, 'no_logger'),
            if(
                TRY_CAST(regexp_extract(entry_date, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) IS NULL,
                'bad_date',
                NULL
            ),
            if(regexp_full_match(duration_minutes, ' *\d+ *'), NULL, 'bad_minutes'),
            if(regexp_full_match(duration_hours, ' *(\d+\.?\d*|\.\d+) *'), NULL, 'bad_hours')
        ) AS reasons
    FROM $export_rows
)
SELECT * FROM checked WHERE reasons <> ''
