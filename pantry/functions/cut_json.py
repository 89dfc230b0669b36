"""JSON objects that were cut off on their way.

``repaired_object`` takes a line that begins as one JSON object but lacks its
end, and closes it behind the last top-level pair whose value surely ended: a
closed string, object or array, or any value followed by a comma.
"""

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPACE = re.compile(r"[ \t\n\r]*")
STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"')
SCALAR = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
# What may stand at the end of a line that goes on: a string, a number or a word without its end.
OPEN_STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*(?:\\(?:u[0-9a-fA-F]{0,3})?)?')
OPEN_SCALAR = re.compile(r"t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?|-|-?(?:0|[1-9][0-9]*)(?:\.[0-9]*|(?:\.[0-9]+)?[eE][+-]?)")


def repair(line: str | None) -> str | None:
    """The repaired object, or None if ``line`` isn't the beginning of one whose end is missing."""
    if line is None:
        return None
    at = SPACE.match(line).end()
    if not line.startswith("{", at):
        return None
    # ``open`` holds the containers around ``at``; ``due`` is what must come next.
    open_, due, at = ["{"], "first key", at + 1
    kept = at
    while open_:
        at = SPACE.match(line, at).end()
        if at == len(line):
            return line[:kept] + "}"
        mark = line[at]
        if due.startswith("first") and mark == ("}" if due == "first key" else "]") or due == "comma" and mark == ("}" if open_[-1] == "{" else "]"):
            open_.pop()
            due, at = "comma", at + 1
            kept = at if len(open_) == 1 else kept
        elif due == "comma":
            if mark != ",":
                return None
            kept = at if len(open_) == 1 else kept
            due, at = "key" if open_[-1] == "{" else "value", at + 1
        elif due == "colon":
            if mark != ":":
                return None
            due, at = "value", at + 1
        elif mark == '"':
            closed = STRING.match(line, at)
            if not closed:
                return line[:kept] + "}" if OPEN_STRING.fullmatch(line, at) else None
            at = closed.end()
            if due.endswith("key"):
                due = "colon"
            else:
                due, kept = "comma", at if len(open_) == 1 else kept
        elif due.endswith("key"):
            return None
        elif mark in "{[":
            open_.append(mark)
            due, at = "first key" if mark == "{" else "first value", at + 1
        else:
            if OPEN_SCALAR.fullmatch(line, at):
                return line[:kept] + "}"
            scalar = SCALAR.match(line, at)
            if not scalar:
                return None
            due, at = "comma", scalar.end()
    return None


@F.pandas_udf(StringType())
def repaired_object(line: pd.Series) -> pd.Series:
    return line.map(repair, na_action="ignore")
