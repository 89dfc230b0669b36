"""Checks on the raw JSON Lines feed, before the fixed schema is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.json_lines import is_blank_line, is_json_object, json_object
from pantry.operators.validation import is_corrupt
from pantry.schema import RAW_FIELDS, RAW_SCHEMA


def with_recipe_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with the nine raw fields read from ``line`` with the fixed schema.

    Keys match case-sensitively and extra keys are ignored; a number, object
    or array where a string belongs is kept as its JSON text.  A line that is
    not exactly one complete JSON object gives nine NULLs.
    """
    parsed = lines.select("*", json_object("line", RAW_SCHEMA).alias("_recipe"))
    return parsed.select(*lines.columns, "_recipe.*")


def non_blank(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank_line("line"))


def json_parse_failures(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object."""
    return non_blank(lines).where(~is_json_object("line")).select(
        "line_id", "source_file", "line_no", "line"
    )


def _objects(lines: DataFrame) -> DataFrame:
    return non_blank(lines).where(is_json_object("line"))


def unknown_json_keys(lines: DataFrame) -> DataFrame:
    """Top-level keys outside the fixed schema (case-sensitive), per key."""
    keys = _objects(lines).select(
        "line_id",
        "arrived_at",
        F.explode(F.array_distinct(F.json_object_keys("line"))).alias("json_key"),
    )
    unknown = keys.where(~F.col("json_key").isin(list(RAW_FIELDS)))
    return unknown.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrived_at")
    )


def _json_type(variant_type: Column, text: Column) -> Column:
    # An object that repeats a key has no variant, here or within an array.
    return (
        F.when(variant_type.isNull() & text.startswith("{"), "object")
        .when(variant_type.isNull() & text.startswith("["), "array")
        .when(variant_type.isNull(), F.lit(None))
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.isin("STRING", "VOID"), F.lit(None))
        .otherwise("number")
    )


def json_type_mismatches(lines: DataFrame) -> DataFrame:
    """Recipe fields holding a number, object, array or boolean, per line."""
    variants = T.StructType([T.StructField(c, T.VariantType()) for c in RAW_FIELDS])
    objects = non_blank(lines).select(
        "line_id",
        json_object("line", variants).alias("v"),
        json_object("line", RAW_SCHEMA).alias("parsed"),
    )
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("json_key"),
                _json_type(F.schema_of_variant(F.col("v")[c]), F.col("parsed")[c]).alias("json_type"),
                F.col("parsed")[c].alias("value_text"),
            )
            for c in RAW_FIELDS
        ]
    )
    return (
        objects.select("line_id", F.inline(checks))
        .where(F.col("json_type").isNotNull())
        .select("line_id", "json_key", "json_type", "value_text")
    )


def routed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their nine fields and the quarantine decision."""
    return with_recipe_fields(non_blank(lines)).withColumn("quarantined", is_corrupt())


def quarantine_rate_by_file(lines: DataFrame) -> DataFrame:
    """Non-blank lines per file, how many the ingest quarantines, and their share.

    Every file with a line is listed; a file of blank lines only has 0 lines
    and a NULL share.
    """
    routed = with_recipe_fields(lines.select("source_file", "line", is_blank_line("line").alias("blank")))
    out = routed.groupBy("source_file").agg(
        F.count_if(~F.col("blank")).alias("lines"),
        F.count_if(~F.col("blank") & is_corrupt()).alias("quarantined"),
    )
    return out.withColumn(
        "quarantined_pct",
        F.round(F.try_divide(F.col("quarantined") * 100.0, F.col("lines")), 2),
    )


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Why the ingest quarantines each line, counted per file and reason.

    * ``not_json_object``: the line is not exactly one complete JSON object;
    * ``no_recipe_fields``: an object without any of the nine recipe keys;
    * ``empty_recipe_fields``: recipe keys are present but all NULL or empty.
    """
    known = F.array(*[F.lit(c) for c in RAW_FIELDS])
    routed = with_recipe_fields(non_blank(lines).select(
        "source_file", "line", is_json_object("line").alias("ok"), F.json_object_keys("line").alias("keys")
    )).where(is_corrupt())
    reason = (
        F.when(~F.col("ok"), "not_json_object")
        .when(~F.coalesce(F.arrays_overlap("keys", known), F.lit(False)), "no_recipe_fields")
        .otherwise("empty_recipe_fields")
    )
    return routed.groupBy("source_file", reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
