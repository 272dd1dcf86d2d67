"""Logistic and Poisson regression regularised toward a prior, so one estimator works for any training set size."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

# Two labels per family whose mean equals the prediction at an offset of 0.
_NEUTRAL_OUTCOMES = {"binomial": (0, 1), "poisson": (0, 2)}


def make_sql_transformer(*columns: str) -> SQLTransformer:
    """Create a pipeline stage that adds SQL expressions as columns."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def fit_glm_with_prior(
    train_df: DataFrame,
    prior: str,
    features: Sequence[str],
    outcome: str,
    family: str,
    *,
    prior_examples: float,
    weight: str = "1",
    prediction: str = "prediction",
) -> PipelineModel:
    """Fit a GLM on ``features`` with the ``prior`` log odds or log rate as its offset. All are SQL expressions.

    The ridge penalty has the weight of ``prior_examples`` examples: with no training data the model returns the prior,
    whose influence fades as the data grows. Features are capped at their training maximum to avoid extrapolation.
    """
    stat_exprs = (
        f"zeroifnull({agg}({feature}))"
        for feature in features
        for agg in ("max", "avg")
    )
    total_weight, *stats = train_df.selectExpr(
        f"double(zeroifnull(sum({weight})))", *stat_exprs
    ).first()
    centred = {
        f"feature_{i}": f"least({feature}, {max_value}D) - {mean}D"
        for i, (feature, max_value, mean) in enumerate(
            zip(features, stats[::2], stats[1::2])
        )
    }
    featurizer = make_sql_transformer(
        f"double({prior}) AS prior",
        *(f"{expr} AS {name}" for name, expr in centred.items()),
    )
    assembler = VectorAssembler(inputCols=list(centred), outputCol="features")

    observed = featurizer.transform(train_df).selectExpr(
        f"double({outcome})", f"double({weight})", "prior", *centred
    )
    # The intercept is not regularised. Two pseudo-observations consistent with the prior keep it finite.
    neutral_exprs = (
        f"explode(array{_NEUTRAL_OUTCOMES[family]})",
        "1",
        "0",
        *"0" * len(centred),
    )
    pseudo_observations = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        *neutral_exprs
    )
    # Iteratively reweighted least squares needs only a few passes over the data, while gradient descent needs dozens.
    regression = GeneralizedLinearRegression(
        family=family,
        offsetCol="prior",
        weightCol="weight",
        regParam=prior_examples / (total_weight + 2),
        tol=1e-4,
        predictionCol=prediction,
    )
    labelled = observed.union(pseudo_observations).toDF(
        "label", "weight", "prior", *centred
    )
    return PipelineModel(
        [featurizer, assembler, regression.fit(assembler.transform(labelled))]
    )
