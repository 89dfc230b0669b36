"""Plain-Python statements of the cleaning rules, for comparison with Spark."""

import datetime as dt
import html
import re

INT_MAX = 2147483647


def minutes(raw):
    if raw is None:
        return 0.0

    def part(unit):
        m = re.search(r"([0-9]+)" + unit, raw)
        if not m:
            return 0.0
        v = int(m.group(1))
        return float(v) if v <= INT_MAX else 0.0

    return part("H") * 60.0 + part("M") + part("S") / 60.0


def published(raw):
    if raw is None:
        return None
    m = re.match(r"^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[^0-9]|$)", raw)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def clean(raw):
    if raw is None:
        return None
    s = raw.strip(" ")
    s = re.sub(" {2,}", "", s)
    s = html.unescape(s.lower())
    return s or None


def label(total):
    if total is None:
        return None
    if total < 30:
        return "easy"
    if total <= 60:
        return "medium"
    return "hard"


def corrupt(row, fields):
    return all(row[f] is None or row[f] == "" for f in fields)


def half_up(x, places):
    """Round half up on the shortest decimal form, as the jobs specify."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
