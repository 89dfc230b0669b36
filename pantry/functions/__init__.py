"""Column expressions used by the recipe transforms."""

from pantry.functions.dates import published_date
from pantry.functions.durations import duration_minutes, is_iso_duration
from pantry.functions.text import clean_text, decode_html_entities
from pantry.functions.urls import is_blank_url, norm_url

__all__ = [
    "clean_text",
    "decode_html_entities",
    "duration_minutes",
    "is_blank_url",
    "is_iso_duration",
    "norm_url",
    "published_date",
]
