"""Binary classification with logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.storage.scratch import materialize_with_metrics


def predict_probability(
    examples: DataFrame, label_col: str, output_col: str, prior: float
) -> DataFrame:
    """Fit on the `is_training` rows and return the others with a probability in `output_col`.

    `examples` must have a `features` vector and a boolean `label_col`. `prior` is the precision of
    a Gaussian prior on each weight, so regularisation weakens as the training set grows. Unless the
    training set contains both classes, every row gets the smoothed base rate.
    """
    is_training = col("is_training")
    examples, metrics = materialize_with_metrics(
        examples,
        trained=count_if(is_training),
        positives=count_if(is_training & col(label_col)),
    )
    n_train = metrics["trained"]
    n_positive = metrics["positives"]
    test_df = examples.filter(~is_training)
    if n_positive in (0, n_train):
        return test_df.withColumn(output_col, lit((n_positive + 1) / (n_train + 2)))

    estimator = LogisticRegression(
        regParam=prior / n_train, standardization=False, maxIter=25, tol=1e-4
    )
    train_df = examples.filter(is_training).withColumn(
        "label", col(label_col).cast("double")
    )
    model = estimator.fit(train_df)
    # Clear the training summary: it references the session, which Spark 4.1 cannot serialize for
    # the executors once it has observed a write.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model.transform(test_df).withColumn(
        output_col, vector_to_array(col("probability"))[1]
    )
