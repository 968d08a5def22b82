"""DuckDB reference queries that independently verify the results of the preparation jobs."""

from cohortml.schema import FEATURES, TEXT_COLUMNS, VITALS


def render_for_columns(
    columns: tuple[str, ...], template: str, separator: str = ", "
) -> str:
    """Render a SQL template once per column and join the results with ``separator``."""
    return separator.join(template.format(name=column) for column in columns)


def mean_vitals_sql(keys: str, readings_table: str) -> str:
    mean_exprs = render_for_columns(
        VITALS, "avg({name}) FILTER (isfinite({name})) AS {name}"
    )
    return f"""
SELECT {keys}, count(*) AS readings, {mean_exprs}
FROM {readings_table} WHERE patient_no IS NOT NULL GROUP BY ALL"""


def _encode_attributes_sql(info_query: str) -> str:
    ordinal_code_sql = (
        "(dense_rank() OVER (ORDER BY nullif({}, '') NULLS FIRST) - 1)".format
    )
    return f"""
SELECT origin, patient_no, gender, CASE WHEN isfinite(age) THEN age END AS age,
    {ordinal_code_sql("comorbidities")} AS comorbidity_code,
    ({ordinal_code_sql("antibiotics")} > 0)::INT AS antibiotics_flag,
    ({ordinal_code_sql("bacteria")} > 0)::INT AS bacteria_flag,
    target
FROM ({info_query})"""


ALL_FEATURES_NOT_NULL = render_for_columns(FEATURES, "{name} IS NOT NULL", " AND ")

FILLED_TEXTS = f"""
SELECT patient_no, {render_for_columns(TEXT_COLUMNS, "coalesce(nullif({name}, ''), '0') AS {name}")}
FROM train_info"""

PRESENCE_FLAGS = """
SELECT patient_no,
    (coalesce(antibiotics, '') <> '')::INT AS antibiotics_flag,
    (coalesce(bacteria, '') <> '')::INT AS bacteria_flag
FROM train_info"""

_UNPIVOTED_CATEGORIES = render_for_columns(
    TEXT_COLUMNS,
    "SELECT '{name}' AS column_name, nullif({name}, '') AS category FROM train_info",
    " UNION ALL ",
)

DICTIONARIES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY category NULLS FIRST) - 1 AS code,
    category, count(*) AS patients
FROM ({_UNPIVOTED_CATEGORIES}) GROUP BY column_name, category"""

_DICTIONARY_JOINS = render_for_columns(
    TEXT_COLUMNS,
    "LEFT JOIN dictionaries {name} ON {name}.column_name = '{name}'"
    " AND {name}.category IS NOT DISTINCT FROM nullif(info.{name}, '')",
    "\n",
)
_CATEGORY_CODE = "coalesce({0}.code, (SELECT count(*) FROM dictionaries WHERE column_name = '{0}'))".format

ENCODED_SCORING_COHORT = f"""
WITH dictionaries AS ({DICTIONARIES})
SELECT patient_no, gender, CASE WHEN isfinite(age) THEN age END AS age,
    {_CATEGORY_CODE("comorbidities")} AS comorbidity_code,
    ({_CATEGORY_CODE("antibiotics")} > 0)::INT AS antibiotics_flag,
    ({_CATEGORY_CODE("bacteria")} > 0)::INT AS bacteria_flag,
    comorbidities.code IS NULL AS unseen
FROM score_info info {_DICTIONARY_JOINS}"""

ROSTER_ENTRIES = (
    "SELECT info.*, roster.target FROM score_info info JOIN roster USING (patient_no)"
)

_TRAINING_ROWS = "SELECT 'train' AS origin, * FROM train_info"

STACKED_ATTRIBUTES = f"""
{_TRAINING_ROWS}
UNION ALL SELECT 'score', * REPLACE (NULL AS target) FROM ({ROSTER_ENTRIES})"""

ENCODED_ATTRIBUTES = (
    f"SELECT * EXCLUDE (origin) FROM ({_encode_attributes_sql(_TRAINING_ROWS)})"
)

JOINT_ENCODED_ATTRIBUTES = _encode_attributes_sql(STACKED_ATTRIBUTES)

PATIENT_MEANS = mean_vitals_sql("patient_no", "train_tpr")

SCORING_MEANS = mean_vitals_sql("patient_no", "score_tpr")

_MOMENTS_PER_VITAL = render_for_columns(
    VITALS,
    "SELECT '{name}' AS vital, count({name}) AS patients, avg({name}) AS mean,"
    " var_pop({name}) AS variance FROM means",
    " UNION ALL ",
)

SCALER_MOMENTS = f"""
WITH means AS ({PATIENT_MEANS})
SELECT *, CASE WHEN variance < 1e-20 THEN 1 ELSE sqrt(variance) END AS scale
FROM ({_MOMENTS_PER_VITAL})"""

_Z_SCORES = render_for_columns(
    VITALS,
    "(SELECT ({name} - mean) / scale FROM moments WHERE vital = '{name}') AS {name}",
)

JOINT_STANDARDIZED_VITALS = f"""
WITH moments AS ({SCALER_MOMENTS})
SELECT origin, patient_no, {_Z_SCORES}
FROM (SELECT 'train' AS origin, * FROM ({PATIENT_MEANS})
    UNION ALL SELECT 'score', * FROM ({SCORING_MEANS}))"""

STANDARDIZED_VITALS = f"""
SELECT * EXCLUDE (origin) FROM ({JOINT_STANDARDIZED_VITALS}) WHERE origin = 'train'"""

FEATURE_TABLE = f"""
SELECT patient_no, {", ".join(FEATURES)}, target
FROM ({ENCODED_ATTRIBUTES}) JOIN ({STANDARDIZED_VITALS}) USING (patient_no)
WHERE {ALL_FEATURES_NOT_NULL} AND target IN (0, 1)"""

JOINT_FEATURE_TABLE = f"""
SELECT origin, patient_no, {", ".join(FEATURES)}, target
FROM ({JOINT_ENCODED_ATTRIBUTES}) JOIN ({JOINT_STANDARDIZED_VITALS}) USING (origin, patient_no)
WHERE {ALL_FEATURES_NOT_NULL} AND (origin = 'score' OR target IN (0, 1))"""

_RESCALED_FEATURES = render_for_columns(
    FEATURES,
    "({name} - avg({name}) FILTER (origin = 'train') OVER ())"
    " / coalesce(nullif(stddev_pop({name}) FILTER (origin = 'train') OVER (), 0), 1) AS {name}",
)

SCALED_FEATURE_TABLE = f"""
SELECT origin, patient_no, {_RESCALED_FEATURES}, target FROM ({JOINT_FEATURE_TABLE})"""

PROJECTED_FEATURES = f"""
SELECT patient_no, bacteria_flag, t, p, r, nbps, target FROM ({FEATURE_TABLE})"""
