import random

from pyspark.sql import functions as F

from pantry.operators import model

# Made-up recipes whose words carry the difficulty, to check that the model
# learns from text: quick dishes are easy, weeknight dishes medium, slow
# braises hard.
KINDS = [
    ("quick salad toss", "lettuce, lemon, oil", 12.0),
    ("weeknight stir fry", "noodles, soy, pepper", 45.0),
    ("slow braised shoulder", "pork shoulder, stock, wine", 240.0),
]


def test_model_learns_difficulty_from_text(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        name, ing, total = KINDS[i % 3]
        extra = rnd.choice(["family", "classic", "easy", "best", "our"])
        rows.append((i, f"{extra} {name}", ing, None, total))
    known = spark.createDataFrame(rows, "record_id long, name string, ingredients string, recipeYield string, totalCookTime double")
    result = model.held_out_accuracy(known).first()
    assert result.test_rows > 50
    assert result.accuracy > 0.95
    assert result.accuracy > result.majority_accuracy + 0.3

    fitted = model.fit_difficulty_model(known)
    missing = spark.createDataFrame(
        [(1, "slow braised beef", "beef, stock", None), (2, "quick salad", "lettuce", None)],
        "record_id long, name string, ingredients string, recipeYield string",
    )
    got = {r.record_id: r.predicted_difficulty for r in model.predict_difficulty(fitted, missing).collect()}
    assert got == {1: "hard", 2: "easy"}
    assert missing.where(F.col("record_id") > 0).count() == 2
