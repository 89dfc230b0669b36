"""A word index over recipe ingredients, stored so that one word is found quickly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "word string, url string, occurrences long"


def ingredient_words(recipes: DataFrame) -> DataFrame:
    """(word, url, occurrences): the runs of letters in each recipe's ingredients, in lower case."""
    words = recipes.select("url", F.explode(F.regexp_extract_all("ingredients", F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.groupBy(F.lower("word").alias("word"), "url").agg(F.count(F.lit(1)).alias("occurrences"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index in the order of its words.

    Each file, and each row group in it, holds a narrow range of words, so a
    look-up skips the rest by their statistics.  A frequent word takes several files.
    """
    index.repartitionByRange("word", "url").sortWithinPartitions("word", "url").write.parquet(path)


def read_word_index(spark: SparkSession, path: str, word: str | None = None) -> DataFrame:
    """The whole index, or the recipes that hold ``word``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return index if word is None else index.where(F.col("word") == F.lower(F.lit(word)))
