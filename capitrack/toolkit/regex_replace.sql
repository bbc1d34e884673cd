-- Board part of each file name.
SELECT path, file, regexp_replace(regexp_replace(regexp_replace(file, '^[0-9.]+\s*-\s*', ''), '\.xlsx$', ''), '\s+', ' ', 'g') AS board_part FROM manifest
