import pytest

from cohortml.operators import joins
from cohortml.operators.encoding import AttributeEncoder, Dictionaries
from cohortml.runtime import create_local_dataframe
from cohortml.schema import INFO_SCHEMA, TEXT_COLUMNS
from tests.support.builders import EDGE_CASE_TEXTS


def info(spark, texts):
    rows = [
        (patient_no, 0, 50.0, text, text, text) for patient_no, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, INFO_SCHEMA)


def collect_encoded_column(encoder, df, column):
    return [row[column] for row in encoder.apply(df).orderBy("patient_no").collect()]


def test_codes_sort_missing_first_and_are_case_sensitive(spark):
    df = info(spark, ["b", None, "a", "B", ""])
    assert collect_encoded_column(AttributeEncoder.fit(df), df, "comorbidity_code") == [
        3,
        0,
        2,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("texts", "flags"), [(["x", None, "y"], [1, 0, 1]), (["x", "y", "x"], [0, 1, 0])]
)
def test_flag_is_zero_for_first_category_even_if_not_missing(spark, texts, flags):
    df = info(spark, texts)
    assert (
        collect_encoded_column(AttributeEncoder.fit(df), df, "bacteria_flag") == flags
    )


def test_unseen_values_map_to_next_unused_code(spark):
    train_df = info(spark, ["x", "y"])
    new_df = info(spark, ["x", "y", "a", None])
    restored = Dictionaries.from_table(Dictionaries.fit(train_df, TEXT_COLUMNS).table)
    for encoder in (
        AttributeEncoder.fit(train_df),
        AttributeEncoder.from_dictionaries(restored),
    ):
        assert collect_encoded_column(encoder, new_df, "comorbidity_code") == [
            0,
            1,
            2,
            2,
        ]
        assert collect_encoded_column(encoder, new_df, "unseen") == [
            False,
            False,
            True,
            True,
        ]
        assert collect_encoded_column(encoder, new_df, "antibiotics_flag") == [
            0,
            1,
            1,
            1,
        ]


def test_empty_dictionary_encodes_all_values_as_zero(spark):
    encoder = AttributeEncoder.fit(info(spark, []))
    (row,) = encoder.apply(info(spark, ["x"])).collect()
    assert (row.comorbidity_code, row.bacteria_flag, row.unseen) == (0, 0, True)


def test_codes_are_dense_across_partitions_without_broadcast(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"text {n * 7919 % 500}" for n in range(700)],
        *["common"] * 400,
    ]
    df = info(spark, texts)
    encoder = AttributeEncoder.fit(df)

    categories = sorted({text or "" for text in texts})
    assert encoder.dictionaries.table.rdd.getNumPartitions() > 1
    assert collect_encoded_column(encoder, df, "comorbidity_code") == [
        categories.index(t or "") for t in texts
    ]
