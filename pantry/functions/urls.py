"""Recipe url helpers: the url is the natural key of a recipe."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank_url(url: Column | str) -> Column:
    """True for NULL, empty or space-only urls, which identify no recipe."""
    url = F.col(url) if isinstance(url, str) else url
    return url.isNull() | (F.trim(url) == F.lit(""))


def norm_url(url: Column | str) -> Column:
    """Url with spaces trimmed, lower-cased and one trailing '/' removed."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(F.lower(F.trim(url)), r"/\z", "")
