"""Command-line interface for the workflows, saved models, batch jobs and streaming jobs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cohortml import plans
from cohortml.models.descent import Descent
from cohortml.models.saved import SavedModel
from cohortml.operators.folds import FoldPlan
from cohortml.plans import classifier_workflow, deployment, logistic_workflow
from cohortml.plans.inputs import (
    SCORE_MODE,
    VALIDATE_MODE,
    FileInputs,
    Inputs,
    TableInputs,
)
from cohortml.plans.preparation import prepare_readings
from cohortml.runtime import build_session, session_settings, small_file_settings
from cohortml.sources.output import Output
from cohortml.sources.tables import read_table
from cohortml.streaming.batches import read_table_stream
from cohortml.streaming.readings import LiveDailyMeans, LiveMeans, LiveMoments
from cohortml.streaming.scoring import LivePredictions, RosterAnswers
from cohortml.streaming.training import LiveNaiveBayes
from cohortml.streaming.workbooks import Inbox, WorkbookTables

_PREVIEW_ROWS = 60

# Job name -> (job class, source table streamed from the inbox, required CLI options).
_STREAMING_JOBS = {
    "workbooks": (WorkbookTables, None, ()),
    "means": (LiveMeans, "train_tpr", ()),
    "moments": (LiveMoments, "train_tpr", ()),
    "daily-means": (LiveDailyMeans, "score_tpr", ()),
    "predictions": (LivePredictions, "score_tpr", ("data", "model")),
    "roster": (RosterAnswers, "roster", ("data", "model")),
    "naive-bayes": (LiveNaiveBayes, "train_info", ("data",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        _resolve_options(options)
    except ValueError as error:
        parser.error(str(error))
    if options.verbosity:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("cohortml").setLevel(logging.INFO)
    spark = build_session(f"cohortml {options.command}")
    with session_settings(
        spark, small_file_settings(spark) if _uses_workbooks(options) else {}
    ):
        result_df = options.run(spark, options)
    if result_df is not None:
        result_df.orderBy(result_df.columns[:2]).show(_PREVIEW_ROWS, truncate=False)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``cohortml.plans`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortml", description="Classify patients on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.add_argument("-v", "--verbosity", type=int, choices=(0, 1), default=0)
        subparser.set_defaults(run=handler)
        return subparser

    classifiers = add_command("classifiers", _classifiers)
    _add_workflow_options(classifiers, classifier_workflow.SCORING_FEATURE_COUNT)

    logistic = add_command("logistic", _logistic)
    _add_workflow_options(logistic, logistic_workflow.SCORING_FEATURES)
    logistic.add_argument(
        "-l", "--learning-rate", type=float, default=Descent.learning_rate
    )
    logistic.add_argument(
        "-r", "--regularization", type=int, default=Descent.regularization
    )
    logistic.add_argument("-p", "--penalty", type=float, default=Descent.penalty)
    logistic.add_argument(
        "--stepwise", action="store_true", help="make one pass per update"
    )
    logistic.add_argument(
        "--damp",
        nargs="*",
        default=logistic_workflow.UNSTABLE_FEATURES,
        help="features whose oscillating fits are damped; name none to follow every oscillation",
    )

    train = add_command("train", _train)
    score = add_command("score", _score)
    for subparser in (train, score):
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--model", required=True, help="folder of the saved model"
        )
    score.add_argument("--output", required=True)

    summaries = [
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    job = add_command(
        "job",
        _job,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument("--output", required=True)
    job.add_argument(
        "--set",
        nargs="+",
        default=(),
        type=_setting,
        metavar="NAME=VALUE",
        help="further arguments of the job, such as k=5 or kind=train",
    )

    watch = add_command("watch", _watch)
    watch.add_argument("name", choices=_STREAMING_JOBS)
    watch.add_argument(
        "--inbox", required=True, help="folder in which new files appear"
    )
    watch.add_argument("--output", required=True)
    watch.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    watch.add_argument("--files-per-batch", type=int)
    watch.add_argument("--data", help="folder of the static input tables")
    watch.add_argument("--model", help="folder of the saved model")
    return parser


def _add_workflow_options(parser: argparse.ArgumentParser, features: int) -> None:
    parser.add_argument(
        "-m",
        "--mode",
        type=int,
        choices=(VALIDATE_MODE, SCORE_MODE),
        default=VALIDATE_MODE,
        help="0 cross-validates, 1 scores the roster",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of input tables")
    source_group.add_argument(
        "--training-workbooks", help="folder of .xlsx files with labels"
    )
    parser.add_argument(
        "--scoring-workbooks", help="folder of .xlsx files without labels"
    )
    parser.add_argument(
        "--rosters", help="folder of .csv files that list whom to score"
    )
    parser.add_argument(
        "--extra-measures",
        nargs="+",
        default=(),
        help="further columns of the readings to use",
    )
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "-k", type=int, default=features, help="number of features to score with"
    )
    for name in ("folds", "repeats", "seed"):
        parser.add_argument(f"--{name}", type=int, default=getattr(FoldPlan, name))


def _setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _resolve_options(options: argparse.Namespace) -> None:
    """Build the config objects and validate the options before the Spark session starts."""
    required_options = (
        _STREAMING_JOBS[options.name][2] if options.command == "watch" else ()
    )
    if "folds" in options:
        options.plan = FoldPlan(options.folds, options.repeats, options.seed)
        if options.training_workbooks and options.mode == SCORE_MODE:
            required_options = ("scoring_workbooks", "rosters")
    if "penalty" in options:
        hyperparams = (options.learning_rate, options.regularization, options.penalty)
        options.descent = Descent(*hyperparams, stepwise=options.stepwise)
    if options.command == "job":
        options.arguments = _build_job_arguments(
            discover_jobs()[options.name], dict(options.set), options.output
        )
    for name in required_options:
        if not getattr(options, name):
            raise ValueError(f"--{name.replace('_', '-')} is required here")


def _build_job_arguments(job: Callable, settings: dict, output: str) -> dict:
    """Map each setting to the job parameter or config dataclass field of the same name."""
    kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "output":
            kwargs[name] = output
        elif is_dataclass(parameter.default):
            field_names = settings.keys() & asdict(parameter.default).keys()
            kwargs[name] = replace(
                parameter.default, **{key: settings.pop(key) for key in field_names}
            )
        elif name in settings:
            kwargs[name] = settings.pop(name)
    if settings:
        raise ValueError(f"{job.__name__} has no setting {', '.join(settings)}")
    return kwargs


def _uses_workbooks(options: argparse.Namespace) -> bool:
    if options.command == "watch":
        return options.name == "workbooks"
    return getattr(options, "training_workbooks", None) is not None


def _load_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    if options.data:
        return TableInputs(spark, options.data, options.extra_measures)
    input_dirs = (
        options.training_workbooks,
        options.scoring_workbooks,
        options.rosters,
    )
    return FileInputs.from_folders(spark, *input_dirs, options.extra_measures)


def _classifiers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the classifiers by cross-validation, or label the roster with naive Bayes."""
    return classifier_workflow.run_classifiers(
        _load_inputs(spark, options),
        options.mode,
        options.output,
        options.plan,
        options.k,
    )


def _logistic(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cross-validate logistic regression, or score the roster with it."""
    settings = (options.descent, options.plan, options.k, options.damp)
    inputs = _load_inputs(spark, options)
    return logistic_workflow.run_logistic(
        inputs, options.mode, options.output, *settings
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save the preprocessing steps and the naive Bayes model."""
    deployment.train_and_save(spark, options.data, options.model)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a cohort with a saved model."""
    return deployment.score_with_saved(
        spark, options.data, options.model, options.output
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a single job and write its result to a table named after the job."""
    with Output(spark, options.output, options.name) as writer:
        result_df = discover_jobs()[options.name](
            spark, options.data, **options.arguments
        )
        return writer.write(options.name, result_df)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as new files arrive in a folder."""
    job_class, table_name, _ = _STREAMING_JOBS[options.name]
    if table_name:
        stream = read_table_stream(
            spark, options.inbox, table_name, options.files_per_batch
        )
    else:
        stream = Inbox(spark, options.inbox, options.files_per_batch)
    job = job_class(spark, options.output)
    job.start(
        stream, *_load_static_inputs(spark, options), interval=options.interval
    ).awaitTermination()
    return job.current()


def _load_static_inputs(spark: SparkSession, options: argparse.Namespace) -> list:
    data_dir, model_dir = options.data, options.model
    match options.name:
        case "predictions":
            return [
                read_table(spark, data_dir, "score_info"),
                SavedModel.load(spark, model_dir),
            ]
        case "roster":
            return [
                deployment.score_with_saved(
                    spark, data_dir, model_dir, f"{options.output}/scoring"
                )
            ]
        case "naive-bayes":
            return [prepare_readings(spark, data_dir)]
    return []
