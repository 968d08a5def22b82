"""Apply fitted models as column expressions and export them as DataFrames.

A model is a flat list of parameters plus SQL expressions that use them. For a single model the
parameters are inlined as literals; in a cross-validation run they are joined to the held-out rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from cohortml.models.training import FitSpec
from cohortml.operators.folds import explode_repeats
from cohortml.runtime import create_local_dataframe
from cohortml.schema import KEY, LABEL


class Model(Protocol):
    SCHEMA: ClassVar[str]
    features: tuple[str, ...]

    def rows(self) -> list[tuple]:
        """Serialize the model to rows matching ``SCHEMA``."""

    def parameters(self, columns: Sequence[str]) -> list[float]:
        """Return the parameters aligned to ``columns``, which may include unused features."""

    def outputs(
        self, columns: Sequence[str], parameters: Sequence[str]
    ) -> dict[str, str]:
        """Return SQL for each output, including ``prediction``, given SQL for each parameter."""


def model_table(spark: SparkSession, model: Model) -> DataFrame:
    return create_local_dataframe(spark, model.rows(), model.SCHEMA)


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` and the model's other output columns, such as its margin or leaf."""
    return df.withColumns(
        {name: expr(sql) for name, sql in _constant_outputs(model).items()}
    )


def add_model_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one prediction column per model, named by its key in ``models``."""
    return df.withColumns(
        {
            name: expr(_constant_outputs(model)["prediction"])
            for name, model in models.items()
        }
    )


@dataclass(frozen=True)
class Sweep:
    """The fits of a cross-validation run.

    ``setting`` names the hyperparameter column that distinguishes fits within a split.
    """

    fits: list[FitSpec]
    setting: str
    setting_type: str
    values: list

    @classmethod
    def over_feature_counts(cls, fits: list[FitSpec]) -> "Sweep":
        return cls(fits, "k", "int", [len(fit.features) for fit in fits])

    @property
    def keys(self) -> tuple[str, ...]:
        return ("repeat_no", "fold", self.setting)

    def selection_table(self, spark: SparkSession) -> DataFrame:
        rows_per_fit = [[(",".join(fit.features),)] for fit in self.fits]
        return self._table(spark, rows_per_fit, "features string")

    def model_table(self, spark: SparkSession, models: Sequence[Model]) -> DataFrame:
        return self._table(spark, [model.rows() for model in models], models[0].SCHEMA)

    def label_held_out(
        self, folds_df: DataFrame, models: Mapping[str, Sequence[Model]]
    ) -> DataFrame:
        """Return one row per fit and held-out record, with a prediction column per model type.

        The parameter table is broadcast, as it has one row per fit regardless of cohort size.
        """
        used_features = {name for fit in self.fits for name in fit.features}
        columns = [name for name in folds_df.columns if name in used_features]
        aliases = [f"_x{i}" for i in range(len(columns))]
        param_cols, predictions = [], {}
        for name, (model, *_) in models.items():
            params = [f"_{name}_{i}" for i in range(len(model.parameters(columns)))]
            predictions[name] = expr(model.outputs(aliases, params)["prediction"])
            param_cols += params
        rows_per_fit = [
            [[value for model in fit_models for value in model.parameters(columns)]]
            for fit_models in zip(*models.values())
        ]

        # Non-nullable columns keep the generated code small enough for the JVM to compile.
        schema = ", ".join(f"{col_name} double not null" for col_name in param_cols)
        params = broadcast(self._table(folds_df.sparkSession, rows_per_fit, schema))
        exprs = [
            f"coalesce(`{name}`, double('nan')) as {x}"
            for name, x in zip(columns, aliases)
        ]
        held_out_df = explode_repeats(folds_df.selectExpr(KEY, LABEL, "folds", *exprs))
        joined_df = held_out_df.join(params, ["repeat_no", "fold"])
        return joined_df.withColumns(predictions).select(
            KEY, LABEL, *self.keys, *models
        )

    def _table(
        self, spark: SparkSession, rows_per_fit: list[list], schema: str
    ) -> DataFrame:
        rows = [
            (*fit.split, value, *row)
            for fit, value, rows in zip(
                self.fits, self.values, rows_per_fit, strict=True
            )
            for row in rows
        ]
        key_schema = f"repeat_no int, fold int, {self.setting} {self.setting_type}"
        return create_local_dataframe(spark, rows, f"{key_schema}, {schema}")


def _constant_outputs(model: Model) -> dict[str, str]:
    literals = [
        f"double('{float(value)!r}')" for value in model.parameters(model.features)
    ]
    return model.outputs(model.features, literals)
