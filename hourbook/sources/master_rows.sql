-- The student list with missing markers as null.
SELECT if(COLUMNS(*) IN $missing_markers, NULL, COLUMNS(*)) FROM student_master
