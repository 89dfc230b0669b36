"""Column names and fixed schemas of the recipe tables."""

from pyspark.sql import types as T

# The nine raw recipe fields, in the order the delivery format defines them.
RAW_FIELDS = (
    "cookTime",
    "datePublished",
    "description",
    "image",
    "ingredients",
    "name",
    "prepTime",
    "recipeYield",
    "url",
)

# Free-text fields that go through text cleaning.
TEXT_FIELDS = ("description", "ingredients", "name", "recipeYield")

# Duration fields, converted to minutes.
DURATION_FIELDS = ("cookTime", "prepTime")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

CLEANED_FIELDS = RAW_FIELDS + ("totalCookTime", "executionDate")

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("cookTime", T.DoubleType(), True),
        T.StructField("datePublished", T.DateType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("image", T.StringType(), True),
        T.StructField("ingredients", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("prepTime", T.DoubleType(), True),
        T.StructField("recipeYield", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("totalCookTime", T.DoubleType(), True),
        T.StructField("executionDate", T.DateType(), False),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("difficulty", T.StringType(), True),
        T.StructField("avg_total_cooking_time", T.DoubleType(), True),
    ]
)

# Difficulty cut points in minutes: below EASY_BELOW is easy, up to and
# including HARD_ABOVE is medium, above it is hard.
EASY_BELOW = 30.0
HARD_ABOVE = 60.0
