"""How recipes' difficulty develops over their versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.difficulty import difficulty_label
from pantry.operators.versions import keyed, numbered_versions


def difficulty_transitions(cleaned: DataFrame) -> DataFrame:
    """Steps between consecutive versions with a known time, by level before and after.

    Versions whose total is 0 are left out first, so a step may span them.
    """
    timed = cleaned.where(F.col("totalCookTime") != 0).select("url", "record_id", "arrived_at", "totalCookTime")
    numbered = numbered_versions(timed).select("url", "version", F.col("totalCookTime").alias("before"))
    after = numbered.select("url", (F.col("version") - 1).alias("version"), F.col("before").alias("after"))
    steps = numbered.join(after, ["url", "version"]).withColumns({
        "from_difficulty": difficulty_label("before"), "to_difficulty": difficulty_label("after"),
    })
    levels = ["from_difficulty", "to_difficulty"]
    # A recipe's steps are added up first, so that recipes can simply be counted.
    per_url = steps.groupBy("url", *levels).agg(
        F.count(F.lit(1)).alias("n"), F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    return per_url.groupBy(*levels).agg(
        F.sum("n").alias("changes"),
        F.count(F.lit(1)).alias("recipes"),
        (F.sum("before") / F.sum("n")).alias("avg_minutes_before"),
        (F.sum("after") / F.sum("n")).alias("avg_minutes_after"),
    )


def catalogue_by_month(cleaned: DataFrame) -> DataFrame:
    """Recipes available at the end of each month and their mean time, per difficulty.

    A recipe counts with its latest version so far, and not at all while that
    has no known time.  Each month's last version of a recipe adds its own time
    and takes back the one before; running totals of these changes over the
    months give the catalogue, so no recipe is repeated for every month.
    """
    # Whole seconds add up without rounding.
    seconds = F.round(F.col("totalCookTime") * 60).cast("decimal(20,0)")
    version = F.struct(difficulty_label("totalCookTime").alias("difficulty"), seconds.alias("seconds"))
    known = F.when(F.col("totalCookTime") != 0, version)
    monthly = keyed(cleaned).groupBy("url", F.trunc("arrived_at", "month").alias("month")).agg(
        F.max_by(F.struct(known.alias("now")), F.struct("arrived_at", "record_id")).alias("last")
    )
    before = F.lag("last.now").over(Window.partitionBy("url").orderBy("month"))
    changes = monthly.select("month", F.col("last.now").alias("now"), before.alias("before")).select(
        "month",
        F.inline(F.array(
            F.struct(F.lit(1).alias("recipes"), F.col("now.difficulty"), F.col("now.seconds")),
            F.struct(F.lit(-1).alias("recipes"), F.col("before.difficulty"), (-F.col("before.seconds")).alias("seconds")),
        )),
    )
    # From here on there are at most four rows a month; those without difficulty only mark the month.
    totals = changes.groupBy("difficulty", "month").agg(F.sum("recipes").alias("recipes"), F.sum("seconds").alias("seconds"))
    by_level = Window.partitionBy("difficulty").orderBy("month")
    running = totals.select(
        "difficulty",
        "month",
        F.sum("recipes").over(by_level).alias("recipes"),
        F.sum("seconds").over(by_level).alias("seconds"),
        F.add_months(F.lead("month").over(by_level), -1).alias("until"),
        F.max("month").over(Window.partitionBy()).alias("latest"),
    ).where("difficulty is not null and recipes > 0")
    months = F.expr("sequence(month, coalesce(until, latest), interval 1 month)")
    return running.select(
        F.explode(months).alias("month"),
        "difficulty",
        "recipes",
        (F.col("seconds").cast("double") / F.col("recipes") / 60).alias("avg_total_cooking_time"),
    )
