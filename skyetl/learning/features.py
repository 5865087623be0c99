"""Feature engineering as MLlib pipeline stages, so that it is saved and reloaded with each model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyetl.runtime import observe_metrics, staged
from skyetl.schema import literal_frame

# Jeffreys prior: one pseudo-observation per label, with weight 0.5 and all features set to 0.
_PRIOR = [(0.0, 0.5), (1.0, 0.5)]


def clipped_scale_expr(column: str, zero_at: float, one_at: float) -> str:
    """Return SQL that scales ``column`` linearly from 0 at ``zero_at`` to 1 at ``one_at``, clipped to [0, 1].

    Clipping limits the influence of outliers and prevents a coefficient fitted on a few days
    of mild weather from being extrapolated far beyond them.
    """
    return f"least(greatest((double({column}) - {zero_at}) / {one_at - zero_at}, 0), 1)"


def fit_model(
    train_df: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    estimator: LinearRegression | LogisticRegression,
    penalty: float,
) -> PipelineModel:
    """Fit ``estimator`` on ``features``, a mapping of names to SQL expressions in [0, 1]. Nulls are imputed as 0.

    Flights with the same weather have identical features, so duplicate examples are aggregated into
    weighted rows before fitting. The ridge ``penalty`` is divided by the total weight, so it shrinks
    the coefficients of rare weather conditions and weakens as the training set grows. A weak prior
    keeps the fit well defined when a label value never occurs.
    """
    feature_exprs = {
        f"x_{name}": f"CAST(coalesce({expr}, 0) AS DOUBLE)"
        for name, expr in features.items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    transformer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")

    counts = (
        transformer.transform(train_df)
        .groupBy(*feature_exprs, col(label_col).cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior = literal_frame(train_df.sparkSession, _PRIOR, "label double, weight double")
    weighted, get_metrics = observe_metrics(
        counts.unionByName(prior, allowMissingColumns=True).fillna(0.0),
        size=F.sum("weight"),
    )
    with staged(weighted) as staged_df:
        estimator.setParams(
            weightCol="weight",
            standardization=False,
            regParam=penalty / get_metrics()["size"],
        )
        model = estimator.fit(assembler.transform(staged_df))
    return PipelineModel([transformer, assembler, model])


def fit_classifier(
    train_df: DataFrame, features: Mapping[str, str], label_col: str
) -> PipelineModel:
    """Fit a binary logistic regression with a standard normal prior on each coefficient."""
    estimator = LogisticRegression(family="binomial", probabilityCol="chances")
    return fit_model(train_df, features, label_col, estimator, penalty=1.0)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``, the positive-class probability predicted by a model from ``fit_classifier``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )
