"""Logistic regression on categorical features, shared by the outcome models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import literal, alias_exprs
from amberline.session import materialize

# Feature hashing fixes the number of coefficients, so free text can't grow the model or displace other categories.
NUM_COEFFICIENTS = 1 << 15
# The inverse variance of the prior on each coefficient; it shrinks rare categories toward the mean.
PRIOR_STRENGTH = 4.0
MAX_ITERATIONS = 30


def with_predicted_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, str],
    outcome: str,
) -> DataFrame:
    """Fit a model on `train_df` and add the `probability` that boolean `outcome` is true to `scoring_df`.

    `features` are SQL expressions whose values, including null, are treated as categories. Rare categories are
    not dropped. Training rows with identical features and outcome are aggregated into one weighted row, so the
    optimizer doesn't iterate over the raw rows.
    """
    category_exprs = {
        name: f"concat({literal(name + ':')}, coalesce(concat('=', string({sql})), ''))"
        for name, sql in features.items()
    }
    counts = materialize(
        train_df.where(f"{outcome} IS NOT NULL")
        .groupBy(*alias_exprs(**category_exprs, label=f"double({outcome})"))
        .agg(*alias_exprs(weight="double(count(*))"))
    ).select(
        "label",
        "weight",
        *alias_exprs(categories=f"array({', '.join(category_exprs)})"),
    )
    total, positives = (
        counts.agg(F.sum("weight"), F.expr("sum(weight * label)")).fillna(0).first()
    )
    if positives in (0, total):
        return scoring_df.withColumn(
            "probability", F.lit((positives + 1) / (total + 2))
        )

    encoder = HashingTF(
        numFeatures=NUM_COEFFICIENTS, inputCol="categories", outputCol="features"
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=PRIOR_STRENGTH / total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(encoder.transform(counts))
    features_df = scoring_df.select(
        "*", *alias_exprs(categories=f"array({', '.join(category_exprs.values())})")
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(encoder.transform(features_df)).select(
        *scoring_df.columns, probability.alias("probability")
    )
