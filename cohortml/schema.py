"""Column roles and the declared schemas of the input tables."""

KEY = "patient_no"
LABEL = "target"
CLASSES = (0, 1)

TRAIN = "train"
SCORE = "score"

TEXT_COLUMNS = ("comorbidities", "antibiotics", "bacteria")
ATTRIBUTES = ("gender", "age", *TEXT_COLUMNS)

# Temperature, pulse, respiration, systolic and diastolic pressure.
VITALS = ("t", "p", "r", "nbps", "nbpd")

ENCODED_ATTRIBUTES = (
    "gender",
    "age",
    "comorbidity_code",
    "antibiotics_flag",
    "bacteria_flag",
)

# This order breaks ties in feature selection and the decision tree, and sets weight positions.
FEATURES = (*ENCODED_ATTRIBUTES, *VITALS)

INFO_SCHEMA = (
    "patient_no bigint, gender int, age double, "
    "comorbidities string, antibiotics string, bacteria string"
)
VITALS_SCHEMA = ", ".join(f"{vital} double" for vital in VITALS)
READINGS_SCHEMA = f"patient_no bigint, taken_at timestamp_ntz, charted_at timestamp_ntz, {VITALS_SCHEMA}"

TABLE_SCHEMAS = {
    "train_info": f"{INFO_SCHEMA}, target int",
    "train_tpr": READINGS_SCHEMA,
    "score_info": INFO_SCHEMA,
    "score_tpr": READINGS_SCHEMA,
    "roster": "patient_no bigint, target int",
    "workbooks": "file_name string, kind string, received_at timestamp_ntz, content binary",
    "roster_files": "file_name string, content string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
