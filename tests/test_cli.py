import pandas as pd
import pytest

from cohortml import cli
from tests.support.builders import (
    INFO_HEADER,
    READINGS_HEADER,
    make_cohort_rows,
    make_cohort_workbook,
    workbook,
    write_rows,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(command.split())


def test_scores_roster_from_input_directories(run, tmp_path):
    for name, content in {
        "train/a.xlsx": make_cohort_workbook(*make_cohort_rows(range(120), seed=1)),
        "score/b.xlsx": make_cohort_workbook(
            *make_cohort_rows(range(500, 510), seed=2)
        ),
        "rosters/c.csv": b"No,Target\r\n500,\r\n503,\r\n500,\r\n999,\r\nbad line\r\n",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)

    run(
        f"classifiers -m 1 --training-workbooks {tmp_path}/train --rosters {tmp_path}/rosters"
        f" --scoring-workbooks {tmp_path}/score --output {tmp_path}/out"
    )
    result = pd.concat(map(pd.read_csv, (tmp_path / "out/result").glob("*.csv")))
    assert sorted(result.No) == [500, 500, 503] and set(result.Target) <= {0, 1}
    assert list(pd.read_parquet(tmp_path / "out/quarantine/roster_lines").line) == [
        "bad line"
    ]


def test_extra_measure_is_added_as_feature(run, tmp_path):
    info, readings = make_cohort_rows(range(120), seed=1)
    rows = [
        (no, *vitals, 4 + 2 * info[no][-1] + no / 500) for no, _, _, *vitals in readings
    ]
    sheets = {"Info": [INFO_HEADER, *info], "TPR": [[*READINGS_HEADER, "K"], *rows]}
    (tmp_path / "a.xlsx").write_bytes(workbook(sheets))

    run(
        f"classifiers --training-workbooks {tmp_path} --extra-measures K"
        f" --folds 2 --repeats 1 --output {tmp_path}/out"
    )
    tree_metrics = pd.read_parquet(tmp_path / "out/comparison").query("model == 'tree'")
    assert dict(zip(tree_metrics.k, tree_metrics.accuracy)) == dict.fromkeys(
        range(2, 12), 1
    )


def test_watch_scores_roster_with_saved_model(run, odd_tables, tmp_path, capsys):
    write_rows(tmp_path / "inbox/first.parquet", "roster", [(235, None), (12345, None)])
    common_args = f"--data {odd_tables} --model {tmp_path}/model"
    run(f"train {common_args}")
    run(f"watch roster {common_args} --inbox {tmp_path}/inbox --output {tmp_path}/out")
    assert "|12345     |NULL  |" in capsys.readouterr().out


def test_job_command_writes_result(run, odd_tables, tmp_path):
    run(f"job roster_coverage --data {odd_tables} --output {tmp_path}")
    assert "no_number" in set(pd.read_parquet(tmp_path / "roster_coverage").status)


def test_set_option_configures_job_and_fold_plan(run, odd_tables, tmp_path):
    run(f"job fold_split --data {odd_tables} --output {tmp_path} --set folds=8 fold=7")
    held_out = pd.read_parquet(tmp_path / "fold_split").held_out
    assert abs(held_out.sum() - len(held_out) / 8) < 1


@pytest.mark.parametrize(
    "command",
    [
        "classifiers --data d --output o --mode 2",
        "classifiers --training-workbooks d --output o --mode 1",
        "logistic --data d --output o --regularization 2",
        "logistic --data d --output o --penalty -1",
        "watch predictions --inbox i --output o",
        "job select_k_best --data d --output o --set depth=3",
        "job read_cohort --data d --output o",
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(command, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
