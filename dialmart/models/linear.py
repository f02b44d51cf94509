"""The regularized linear models that the other modules share, fitted by MLlib.

Examples carry a ``label`` and a ``weight``, so equal ones can be counted up before fitting.
Every value of a category that the examples have gets a coefficient of its own, and a null or unseen
value adds nothing. Categories are such as towers and types, which don't grow with the traffic.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.scratch import checkpoint, scratch_folder

TOLERANCE = 1e-5

_MAX_CATEGORIES = 2**31 - 1

# Adds a column, of the given name, with a model's answer for each row.
Predictor = Callable[[DataFrame, str], DataFrame]
# Adds the column ``features``.
Encoder = Callable[[DataFrame], DataFrame]


def fit_probability(
    examples: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    typical_effect: float,
) -> Predictor:
    """Fit the probability that ``label`` is 1.

    Without examples of both labels there is nothing to tell apart, and every row gets the
    smoothed overall rate.

    Args:
        typical_effect: How far one feature is expected to move the log odds. It sets a penalty
            that fades as examples accumulate.
    """
    examples = checkpoint(examples)
    total, positive, labels_differ = _compute_label_stats(examples)
    if not labels_differ:
        return _constant_predictor((positive + 0.5) / (total + 1))
    encode = _fit_encoder(examples, numeric, categorical)
    model = _fit(
        LogisticRegression(regParam=1 / (typical_effect**2 * total)), encode(examples)
    )

    def predict(rows: DataFrame, name: str) -> DataFrame:
        scored = model.transform(encode(rows))
        return scored.select(
            *rows.columns, vector_to_array("probability")[1].alias(name)
        )

    return predict


def fit_mean(
    examples: DataFrame, categorical: Sequence[str], prior_weight: float
) -> Predictor:
    """Fit ``label`` as a sum of category effects, each held back by ``prior_weight`` examples."""
    examples = checkpoint(examples)
    total, label_sum, labels_differ = _compute_label_stats(examples)
    if not labels_differ:
        return _constant_predictor(label_sum / total if total else 0.0)
    encode = _fit_encoder(examples, [], categorical)
    regression = LinearRegression(regParam=prior_weight / total, solver="l-bfgs")
    model = _fit(regression, encode(examples))

    def predict(rows: DataFrame, name: str) -> DataFrame:
        scored = model.transform(encode(rows))
        return scored.select(*rows.columns, F.col("prediction").alias(name))

    return predict


def _fit_encoder(
    examples: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> Encoder:
    """Index the values that the examples have. A mark that all rows bear keeps the index filled."""
    marks = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in categorical
    ]
    marked = F.array_compact(F.array(F.lit("any"), *marks))
    indexer = CountVectorizer(
        inputCol="_marks", outputCol="_values", vocabSize=_MAX_CATEGORIES
    )
    index = indexer.fit(examples.select(marked.alias("_marks")))
    assembler = VectorAssembler(inputCols=[*numeric, "_values"], outputCol="features")
    return lambda rows: assembler.transform(
        index.transform(rows.withColumn("_marks", marked))
    )


def _fit(
    regression: LinearRegression | LogisticRegression, features: DataFrame
) -> Model:
    """Fit a model and return it as saved.

    Saving sheds the training summary. That holds the session, which can't be sent to executors
    once any job in it has used an ``Observation``.
    """
    regression.setParams(weightCol="weight", standardization=False, tol=TOLERANCE)
    model = regression.fit(features)
    with scratch_folder(features.sparkSession) as folder:
        model.save(folder.path)
        return type(model).load(folder.path)


def _compute_label_stats(examples: DataFrame) -> tuple[float, float, bool]:
    """The total weight, the weighted sum of the labels, and whether the labels differ at all."""
    weight, label = F.col("weight"), F.col("label")
    spread = F.max(label) - F.min(label)
    total, label_sum, differ = examples.agg(
        F.sum(weight), F.sum(weight * label), spread > TOLERANCE
    ).first()
    return total or 0, label_sum or 0, bool(differ)


def _constant_predictor(value: float) -> Predictor:
    return lambda rows, name: rows.withColumn(name, F.lit(value))
