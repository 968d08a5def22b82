"""Test that results survive executor loss and that large intermediate tables are cleaned up."""

import pytest

from cohortml.llm.near_dedup import near_duplicates
from cohortml.llm.storage import Scratch
from cohortml.llm.substring_dedup import remove_repeats
from cohortml.runtime import get_shared_dir
from cohortml.sources.folders import Folder
from tests.llm.corpora import documents, random_text
from tests.support.compare import assert_same_rows
from tests.support.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "operator, verdict, job",
    [
        (near_duplicates, "NOT kept", "near-dedup"),
        (remove_repeats, "n_removed > 0", "substring"),
    ],
)
def test_results_survive_executor_loss_after_each_step(
    spark, monkeypatch, operator, verdict, job
):
    original_write = Scratch.write

    def write_with_executor_loss(scratch, df):
        stored_df = original_write(scratch, df)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(Scratch, "write", write_with_executor_loss)
    docs_df = documents(
        spark, [(n, f"{random_text(n % 10, 80)} end{n}") for n in range(30)]
    )
    result_df = operator(docs_df).selectExpr("doc_id", verdict)
    for _ in range(2):
        assert_same_rows(result_df, [(n, n >= 10) for n in range(30)])
        simulate_executor_loss(spark)
    remaining = Folder(spark, f"{get_shared_dir(spark)}/cohortml").names()
    assert remaining and not [name for name in remaining if name.startswith(f"{job}-")]
