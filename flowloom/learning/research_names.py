"""A classifier of network names, trained on the manual annotations in the registry files."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count_distinct,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from flowloom.functions.names import research_flag
from flowloom.session import materialize, new_work_folder
from flowloom.settings import RESEARCH_KEYWORDS

HASHED_FEATURES = 2**15
REGULARISATION = 0.0001
TOLERANCE = 1e-6


def score_names(
    registry_lines: DataFrame,
    keywords: Sequence[str] = RESEARCH_KEYWORDS,
    test_every: int = 5,
    max_iterations: int = 2000,
) -> DataFrame:
    """Predict the probability that each row from `resolve_registry_lines` is a research network.

    Labelled AS numbers that are divisible by `test_every` are held out, so that the `predicted`
    flag can be compared fairly with the `keyword_flag`. Training runs until the loss converges, and
    raises `RuntimeError` if it reaches `max_iterations`.
    """
    note, name = upper("note"), col("raw_name")
    split = (
        when(note.isNull() | ~note.isin("Y", "N"), "unlabelled")
        .when(col("as_number") % test_every == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        registry_lines.select(
            "as_number",
            research_flag(name, keywords).alias("keyword_flag"),
            split.alias("split"),
            when(split == "train", (note == "Y").cast("double")).alias("target"),
            _extract_terms(name, keywords).alias("terms"),
        )
    )
    return _with_scores(examples, max_iterations).select(
        "as_number",
        "keyword_flag",
        "split",
        "score",
        when(col("score") >= 0.5, "Y").otherwise("N").alias("predicted"),
    )


def _extract_terms(name: Column, keywords: Sequence[str]) -> Column:
    """Tokenize the full name and add the keyword flag as a fallback for out-of-vocabulary names."""
    words = regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(
        words, array(concat(lit("keyword="), research_flag(name, keywords)))
    )


def _with_scores(examples: DataFrame, max_iterations: int) -> DataFrame:
    """Fit on rows with a `target` and score all rows. Use `keyword_flag` if a class is missing."""
    if examples.agg(count_distinct("target")).first()[0] < 2:
        return examples.withColumn("score", (col("keyword_flag") == "Y").cast("double"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES
    )
    vectors = hashing_tf.transform(examples)
    # Standardising would weaken the regularisation of rare words, which mostly name a single owner.
    estimator = LogisticRegression(
        labelCol="target", regParam=REGULARISATION, standardization=False
    )
    estimator.setParams(tol=TOLERANCE, maxIter=max_iterations)
    model = estimator.fit(vectors.where(col("target").isNotNull()))
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the classifier did not converge in {max_iterations} iterations"
        )
    # Reload the model to drop its training summary, which serializes the session into every task.
    path = new_work_folder(examples.sparkSession, "model")
    model.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(vectors).withColumn(
        "score", vector_to_array("probability")[1]
    )
