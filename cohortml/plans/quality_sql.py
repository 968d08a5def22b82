"""DuckDB reference queries that independently verify the results of the data quality jobs."""

from cohortml.plans.preparation_sql import (
    PATIENT_MEANS,
    SCORING_MEANS,
    render_for_columns,
)
from cohortml.plans.quality import INPUT_TABLES
from cohortml.schema import LABEL, TABLE_SCHEMAS, VITALS


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    present_predicate = {
        "double": f"isfinite({column})",
        "string": f"{column} <> ''",
    }.get(data_type, "true")
    invalid_predicate = f"{column} NOT IN (0, 1)" if column == LABEL else "false"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
    count(*) - count({column}) FILTER ({present_predicate}) AS missing,
    count(*) FILTER ({invalid_predicate}) AS invalid
FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, *field.split())
    for table in INPUT_TABLES
    for field in TABLE_SCHEMAS[table].split(",")
)

REJECTED_PATIENTS = f"""
SELECT patient_no,
    CASE WHEN info.patient_no IS NULL THEN 'no_info'
        WHEN means.patient_no IS NULL THEN 'no_readings'
        WHEN gender IS NULL THEN 'gender'
        WHEN age IS NULL OR NOT isfinite(age) THEN 'age'
        {render_for_columns(VITALS, "WHEN {name} IS NULL THEN '{name}'", " ")}
        WHEN target IS NULL OR target NOT IN (0, 1) THEN 'target' END AS reason,
    coalesce(readings, 0) AS readings
FROM train_info info FULL JOIN ({PATIENT_MEANS}) means USING (patient_no)
WHERE reason IS NOT NULL"""

ROSTER_COVERAGE = f"""
SELECT roster.patient_no, count(*) AS entries,
    CASE WHEN roster.patient_no IS NULL THEN 'no_number'
        WHEN info.patient_no IS NULL THEN 'no_info'
        WHEN means.patient_no IS NULL THEN 'no_readings'
        WHEN isfinite(age) AND {render_for_columns(("gender", *VITALS), "{name} IS NOT NULL", " AND ")}
        THEN 'ok' ELSE 'incomplete' END AS status
FROM roster
LEFT JOIN score_info info ON info.patient_no = roster.patient_no
LEFT JOIN ({SCORING_MEANS}) means ON means.patient_no = roster.patient_no
GROUP BY ALL"""
