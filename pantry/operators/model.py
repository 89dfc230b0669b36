"""Predicting difficulty from recipe text for recipes without usable times.

About one record in seven has no usable duration, so its total time is 0 and
the report leaves it out.  This model learns the difficulty label from the
text of recipes whose time is known and predicts it for the others.  It is a
Spark ML chain: letter-run tokens from the cleaned name, ingredients and
yield, hashed term frequencies, and multinomial naive Bayes.  Training is one
distributed aggregation (per-class feature sums), scoring is a map over the
records, and the model is a fixed-size matrix (classes x hashed features).
"""

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.difficulty import difficulty_label
from pantry.sources.storage import materialize

# Class index of each label, in the order the model's outputs use.
LABELS = ("easy", "medium", "hard")


def recipe_text(cleaned: DataFrame) -> DataFrame:
    """``cleaned`` with a column ``text`` that joins the text fields it has."""
    fields = [c for c in ("name", "ingredients", "recipeYield", "description") if c in cleaned.columns]
    return cleaned.withColumn("text", F.concat_ws(" ", *fields))


def _label_index():
    label = difficulty_label("totalCookTime")
    return F.when(label == LABELS[0], 0.0).when(label == LABELS[1], 1.0).when(label == LABELS[2], 2.0)


def text_features(num_features: int = 1 << 16) -> list:
    """The stages that turn ``text`` into hashed word counts; they learn nothing."""
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
    ]


def fit_difficulty_model(known: DataFrame) -> PipelineModel:
    """Fit naive Bayes on cleaned records whose total time is known (not 0)."""
    train = recipe_text(known).withColumn("label", _label_index())
    return Pipeline(stages=[*text_features(), NaiveBayes(modelType="multinomial", smoothing=1.0)]).fit(train)


def predict_difficulty(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Predicted label and its probability for each record."""
    scored = model.transform(recipe_text(records))
    labels = F.array(*[F.lit(x) for x in LABELS])
    probs = vector_to_array("probability")
    return scored.select(
        *records.columns,
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_difficulty"),
        F.array_max(probs).alias("confidence"),
    )


def held_out_accuracy(known: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy on a held-out split, next to always guessing the commonest label."""
    labelled = known.withColumn("difficulty", difficulty_label("totalCookTime"))
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed)
    model = fit_difficulty_model(train)
    predicted = predict_difficulty(model, test)
    top = train.groupBy("difficulty").count().orderBy(F.desc("count"), "difficulty").first()
    majority = F.lit(top["difficulty"] if top else None)
    return predicted.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted_difficulty") == F.col("difficulty")).cast("double")).alias("accuracy"),
        F.avg((majority == F.col("difficulty")).cast("double")).alias("majority_accuracy"),
    )


def cross_predictions(known: DataFrame, key: str, folds: int = 5) -> DataFrame:
    """``known`` with ``difficulty`` and ``predicted``, by models that saw no row of the same ``key``.

    Rows are dealt into folds by a hash of ``key``, and each fold is predicted
    by a model fitted on the others.  If these hold no row, the prediction is
    the first label.  Logistic regression is used here: it tells apart the
    middle level, which naive Bayes mostly takes for one of its neighbours.

    Word counts are written once, in place of the texts, and all folds read them.
    """
    dealt = recipe_text(known).select(
        *known.columns, "text", difficulty_label("totalCookTime").alias("difficulty"), _label_index().alias("label"),
        F.pmod(F.xxhash64(key), F.lit(folds)).alias("fold"),
    )
    counted = PipelineModel(text_features()).transform(dealt).drop("text", "tokens")
    counted = materialize(counted, "recipe-word-counts")
    sizes = {r["fold"]: r["count"] for r in counted.groupBy("fold").count().collect()}
    labels = F.array(*[F.lit(x) for x in LABELS])
    parts = []
    for fold in range(folds):
        asked = counted.where(F.col("fold") == fold)
        if sum(n for other, n in sizes.items() if other != fold):
            fitted = LogisticRegression(regParam=0.02, maxIter=30).fit(counted.where(F.col("fold") != fold))
            predicted = F.element_at(labels, F.col("prediction").cast("int") + 1)
            parts.append(fitted.transform(asked).select(*known.columns, "difficulty", predicted.alias("predicted")))
        else:
            parts.append(asked.select(*known.columns, "difficulty", F.lit(LABELS[0]).alias("predicted")))
    return reduce(DataFrame.unionByName, parts)


def write_evaluation(known: DataFrame, key: str, path: str) -> None:
    """Write ``predictions`` and ``shares`` under ``path``: how each row was judged, and how often rightly.

    ``known`` has the columns of cleaned recipes, and ``key`` names one that
    rows share which must not be judged by one another.
    """
    cross_predictions(known, key).drop("name", "ingredients", "recipeYield", "description").write.parquet(f"{path}/predictions")
    shares = prediction_shares(known.sparkSession.read.parquet(f"{path}/predictions"))
    shares.coalesce(1).write.parquet(f"{path}/shares")


def prediction_shares(predictions: DataFrame) -> DataFrame:
    """Rows, share of right predictions and share of all rows, per difficulty and overall (NULL).

    The largest ``share_of_rows`` of a single difficulty is what always giving
    the commonest label would reach.
    """
    right = F.avg((F.col("predicted") == F.col("difficulty")).cast("double")).alias("share_right")
    shares = predictions.rollup("difficulty").agg(F.count(F.lit(1)).alias("rows"), right)
    return shares.withColumn("share_of_rows", F.col("rows") / F.max("rows").over(Window.partitionBy()))
