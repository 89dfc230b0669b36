"""Matching the requested ingredient terms in one pass over the recipes.

A term matches a recipe when the term, lower-cased but not trimmed or
normalised, is a literal substring of the cleaned ingredients.  All terms are
put into one automaton, which finds every term of a text while it reads the
text once: 100,000 terms cost a row about as much as 100.

The automaton goes to every task, so its terms are measured first.  Where they
are larger than ``AUTOMATON_CHARS``, the pieces of each text that are as long
as some term are joined with the terms instead.
"""

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pantry.operators.difficulty import difficulty_label

# Characters of all distinct terms; a character takes up to some 100 bytes of the automaton.
AUTOMATON_CHARS = 2_000_000


def term_finder(needles: DataFrame) -> Column:
    """The distinct values of ``needle`` that the ingredients contain, as an array; all are sent to the tasks."""
    terms = [r.needle for r in needles.collect()]
    automaton = ahocorasick.Automaton()
    for term in filter(None, terms):
        automaton.add_word(term, term)
    automaton.make_automaton()
    shared = needles.sparkSession.sparkContext.broadcast(automaton)
    # Every text holds the empty term.
    everywhere = {""} & set(terms)

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = shared.value.iter if len(shared.value) else lambda text: ()
        for texts in batches:
            yield texts.map(lambda text: [] if text is None else list({term for _, term in find(text)} | everywhere))

    return found("ingredients")


def term_pieces(needles: DataFrame) -> Column:
    """The distinct pieces of the ingredients that are as long as some needle, as an array."""
    lengths = [r.n for r in needles.select(F.length("needle").alias("n")).distinct().collect()]

    def pieces(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("ingredients") - n + 1, F.lit(1)))
        return F.transform(starts, lambda k: F.substr("ingredients", k, n))

    return F.array_distinct(F.flatten(F.transform(F.array(*map(F.lit, lengths)), pieces)))


def _match(rows: DataFrame, search_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` once for each ``needle`` they contain and once with NULL, and the terms with their needle.

    The NULL rows let one aggregation yield both the counts per term and those of all rows.
    """
    terms = search_terms.where(F.col("term").isNotNull()).select(
        "term_id", "term", F.lower(F.col("term")).alias("needle")
    )
    needles = terms.select("needle").distinct()
    size = needles.agg(F.sum(F.length("needle"))).first()[0] or 0
    if size <= AUTOMATON_CHARS:
        row_itself = F.array(F.lit(None).cast("string"))
        found = F.coalesce(term_finder(needles), F.array().cast("array<string>"))
        return rows.withColumn("needle", F.explode(F.concat(row_itself, found))), terms
    matched = rows.withColumn("needle", F.explode(term_pieces(needles))).join(needles, "needle")
    return rows.withColumn("needle", F.lit(None).cast("string")).unionByName(matched), terms


def report_per_term(cleaned: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Difficulty report per requested term, one row per (term_id, difficulty)."""
    rows = cleaned.where(F.col("totalCookTime") != 0).select(
        "ingredients", "totalCookTime", difficulty_label("totalCookTime").alias("difficulty")
    )
    matched, terms = _match(rows, search_terms)
    per_needle = (
        matched.where(F.col("needle").isNotNull())
        .groupBy("needle", "difficulty")
        .agg(
            F.round(F.avg("totalCookTime"), 2).alias("avg_total_cooking_time"),
            F.count(F.lit(1)).alias("recipes"),
        )
    )
    return terms.join(per_needle, "needle").select(
        "term_id", "term", "difficulty", "avg_total_cooking_time", "recipes"
    )


def term_match_counts(cleaned: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Matching rows per requested term and their percentage of all rows."""
    matched, terms = _match(cleaned.select("ingredients"), search_terms)
    # A zero for every term keeps those that nothing matches.
    zeros = terms.select("needle", F.lit(0).alias("n"))
    counts = matched.select("needle", F.lit(1).alias("n")).unionByName(zeros).groupBy("needle").agg(
        F.sum("n").alias("matches")
    )
    # One row per distinct term, so a single window partition is cheap.
    all_rows = F.max(F.when(F.col("needle").isNull(), F.col("matches"))).over(Window.partitionBy())
    return terms.join(counts.withColumn("all_rows", all_rows), "needle").select(
        "term_id",
        "term",
        "matches",
        F.round(F.try_divide(F.col("matches") * 100.0, F.col("all_rows")), 2).alias("match_pct"),
    )


def term_share_by_year(cleaned: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per requested term and publication year, matching rows and their share.

    Rows without a publication date are left out; a (term, year) with no
    match is absent.  One pass: rows are exploded into the terms they match
    and grouped by (term, year).
    """
    dated = cleaned.where(F.col("datePublished").isNotNull()).select(
        "ingredients", F.year("datePublished").alias("year")
    )
    matched, terms = _match(dated, search_terms)
    counts = matched.groupBy("needle", "year").agg(F.count(F.lit(1)).alias("n"))
    year_rows = counts.where(F.col("needle").isNull()).select("year", F.col("n").alias("year_rows"))
    per_term = counts.where(F.col("needle").isNotNull()).join(year_rows, "year")
    return terms.join(per_term, "needle").select(
        "term_id",
        "term",
        "year",
        F.col("n").alias("matches"),
        "year_rows",
        F.round(F.col("n") * 100.0 / F.col("year_rows"), 2).alias("match_pct"),
    )
