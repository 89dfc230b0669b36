"""Jobs compared with their SQL restatements, run by DuckDB over the same tables."""

import pytest

from pantry.plans import cleaning, landing, profile, quality, reports, versions
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "duration_minutes": (cleaning.duration_minutes_table, cleaning.DURATION_MINUTES_SQL),
    "published_date": (cleaning.published_date_table, cleaning.PUBLISHED_DATE_SQL),
    "corrupt_records": (cleaning.corrupt_records, cleaning.CORRUPT_RECORDS_SQL),
    "valid_records": (cleaning.valid_records, cleaning.VALID_RECORDS_SQL),
    "difficulty_label": (cleaning.difficulty_label_table, cleaning.DIFFICULTY_LABEL_SQL),
    "mean_times_by_difficulty": (reports.mean_times_by_difficulty, reports.MEAN_TIMES_BY_DIFFICULTY_SQL),
    "total_time_histogram": (reports.total_time_histogram, reports.TOTAL_TIME_HISTOGRAM_SQL),
    "zero_time_share": (profile.zero_time_share, profile.ZERO_TIME_SHARE_SQL),
    "mean_prep_cook_time": (profile.mean_prep_cook_time, profile.MEAN_PREP_COOK_TIME_SQL),
    "recipes_per_year": (profile.recipes_per_year, profile.RECIPES_PER_YEAR_SQL),
    "recipes_per_month": (profile.recipes_per_month, profile.RECIPES_PER_MONTH_SQL),
    "publication_trend": (profile.publication_trend, profile.PUBLICATION_TREND_SQL),
    "zero_time_share_by_year": (profile.zero_time_share_by_year, profile.ZERO_TIME_SHARE_BY_YEAR_SQL),
    "field_quality_profile": (quality.field_quality_profile, quality.FIELD_QUALITY_PROFILE_SQL),
    "unparseable_durations": (quality.unparseable_durations, quality.UNPARSEABLE_DURATIONS_SQL),
    "invalid_publish_dates": (quality.invalid_publish_dates, quality.INVALID_PUBLISH_DATES_SQL),
    "duration_outliers": (quality.duration_outliers, quality.DURATION_OUTLIERS_SQL),
    "entity_usage": (quality.entity_usage, quality.ENTITY_USAGE_SQL),
    "ingest_file_reconciliation": (landing.ingest_file_reconciliation, landing.INGEST_FILE_RECONCILIATION_SQL),
    "late_deliveries": (landing.late_deliveries, landing.LATE_DELIVERIES_SQL),
    "redelivered_files": (landing.redelivered_files, landing.REDELIVERED_FILES_SQL),
    "exact_repeat_rows": (landing.exact_repeat_rows, landing.EXACT_REPEAT_ROWS_SQL),
    "daily_arrivals": (landing.daily_arrivals, landing.DAILY_ARRIVALS_SQL),
    "dedup_feed": (landing.dedup_feed, landing.DEDUP_FEED_SQL),
    "recipe_change_counts": (versions.recipe_change_counts, versions.RECIPE_CHANGE_COUNTS_SQL),
    "top_changed_recipes": (versions.top_changed_recipes, versions.TOP_CHANGED_RECIPES_SQL),
    "url_variant_groups": (versions.url_variant_groups, versions.URL_VARIANT_GROUPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    assert_same_rows(job(spark, where), sql, where)
