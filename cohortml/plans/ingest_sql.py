"""DuckDB reference query that independently verifies the roster scan."""

VALID_ROSTER_LINES = r"""
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM roster_files
), fields AS (
    SELECT file_name,
        regexp_replace(split_part(line, ',', 1), '^"(.*)"$', '\1') AS number,
        regexp_replace(split_part(line, ',', 2), '^"(.*)"$', '\1') AS answer
    FROM lines WHERE len(string_split(line, ',')) = 2
)
SELECT file_name, try_cast(number AS BIGINT) AS patient_no, try_cast(answer AS INT) AS target
FROM fields
WHERE regexp_full_match(number, '[+-]?[0-9]+') AND patient_no IS NOT NULL
    AND (answer = '' OR regexp_full_match(answer, '[+-]?[0-9]+') AND target IS NOT NULL)"""
