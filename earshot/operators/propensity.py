"""Estimate the probability that a listener clicks a notification about an artist."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.scratch import materialize


def predict_click_propensity(
    examples: DataFrame, l2_penalty: float = 0.001
) -> DataFrame:
    """Fit a logistic regression on (play_cnt, score, clicked, ...) rows and add `probability`.

    The features are ln(play_cnt) and the score, unscaled. The fit minimises the mean log loss plus
    `l2_penalty` times the sum of squared weights; the intercept is not regularised.
    """
    examples = materialize(examples, "examples")
    no_clicks, all_clicks = examples.agg(
        F.bool_and(~F.col("clicked")), F.bool_and("clicked")
    ).first()
    if no_clicks is None or no_clicks or all_clicks:
        return examples.withColumn("probability", F.col("clicked").cast("double"))
    train_df = examples.selectExpr(
        "ln(play_cnt) AS log_plays", "score", "double(clicked) AS label"
    )
    # MLlib halves the L2 term, so double it. The tight tolerance trains until the loss plateaus.
    model = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-15, maxIter=200
    ).fit(
        VectorAssembler(
            inputCols=["log_plays", "score"], outputCol="features"
        ).transform(train_df)
    )
    plays_weight, score_weight = map(float, model.coefficients)
    margin = (
        model.intercept
        + plays_weight * F.log("play_cnt")
        + score_weight * F.col("score")
    )
    return examples.withColumn("probability", 1 / (1 + F.exp(-margin)))
