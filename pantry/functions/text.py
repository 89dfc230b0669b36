"""Free-text cleaning.

Each text field is cleaned in a fixed order: trim U+0020 at both ends, delete
every run of two or more U+0020 (single spaces stay), lower-case, decode HTML
character references once, and turn an empty result into NULL.  Decoding runs
last, so decoded characters are neither lower-cased nor decoded again
('&#66;eef' stays 'Beef', '&amp;amp;' becomes '&amp;').
"""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.session import ship_package

# A character reference as it is written in text: '&' and a name, or '#' and
# decimal digits, or '#x' and hex digits, closed by ';'.
ENTITY_REFERENCE_PATTERN = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);"


def _unescape(value):
    if value is None:
        return None
    return html.unescape(value) if "&" in value else value


@F.pandas_udf(T.StringType())
def _decode_batch(values: pd.Series) -> pd.Series:
    return values.map(_unescape, na_action="ignore")


def decode_html_entities(text: Column | str) -> Column:
    """Decode HTML5 character references once; NULL stays NULL.

    Named references (including the legacy names that may omit ';'), decimal
    and hexadecimal references are decoded with the HTML5 rules, including its
    replacements for invalid code points.  Text without '&' is returned as is.
    The work runs in Arrow batches on the executors.
    """
    ship_package()
    text = F.col(text) if isinstance(text, str) else text
    # Text without '&' holds no reference and is returned as it is; only
    # text with an '&' is sent to the Python workers.
    has_ref = text.contains("&")
    return F.when(has_ref, _decode_batch(F.when(has_ref, text))).otherwise(text)


# The same decoder, flagged so that Catalyst keeps filters on its output
# above it.  A filter on a deterministic UDF's output is pushed below the
# projection with the UDF inlined, and the text is then decoded twice.
_decode_batch_once = _decode_batch.asNondeterministic()


def decode_html_entities_once(text: Column | str) -> Column:
    """``decode_html_entities``, evaluated once even when a filter reads it.

    Filters placed after it are not pushed below it, so callers apply their
    cheap filters on raw columns first.
    """
    ship_package()
    text = F.col(text) if isinstance(text, str) else text
    has_ref = text.contains("&")
    return F.when(has_ref, _decode_batch_once(F.when(has_ref, text))).otherwise(text)


def clean_text_once(raw: Column | str) -> Column:
    """``clean_text`` whose decoding runs once when its result is filtered."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.nullif(decode_html_entities_once(squeezed_lower(raw)), F.lit(""))


def squeezed_lower(raw: Column | str) -> Column:
    """``raw`` trimmed, without runs of spaces and in lower case, not yet decoded."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.lower(F.regexp_replace(F.trim(raw.cast("string")), " {2,}", ""))


def decoded_or_null(squeezed: Column | str) -> Column:
    """The rest of ``clean_text`` after ``squeezed_lower``.

    It names its input several times, so a job over many rows puts the squeezed
    text into a column first; written as one expression it is squeezed each time.
    """
    return F.nullif(decode_html_entities(squeezed), F.lit(""))


def cleans_to_null(raw: Column | str) -> Column:
    """True exactly when ``clean_text(raw)`` is NULL, without decoding.

    Decoding never turns a non-empty string into an empty one, so the result
    is NULL precisely when the trimmed, space-run-free text is NULL or empty.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    squeezed = squeezed_lower(raw)
    return squeezed.isNull() | (squeezed == "")


def may_contain_after_cleaning(raw: Column | str, term: str) -> Column:
    """False only when ``clean_text(raw)`` surely does not contain ``term``.

    Text without '&' is not changed by decoding, so it can contain the
    lower-cased term only if the text before decoding does.  This lets a
    filter drop most rows on the JVM before any text is sent to Python.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    squeezed = squeezed_lower(raw)
    return squeezed.contains(F.lower(F.lit(term))) | squeezed.contains("&")


def clean_text(raw: Column | str) -> Column:
    """Trimmed, space-run-free, lower-cased and entity-decoded text, or NULL."""
    return decoded_or_null(squeezed_lower(raw))
