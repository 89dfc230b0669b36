"""Checks on delivered JSON Lines text.

Spark's JSON reader stops after the first value on a line, so a line such as
'{"a": 1} junk' would still yield a record.  ``json_object`` is strict: the
whole line, apart from surrounding JSON white space, is one complete JSON
object.  To see that, the line is read as the first of two elements of an
array.  The second holds a hash of the line, so nothing on the line can pass
for it, and text after the object moves it or hides it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(line: Column | str, schema: T.StructType) -> Column:
    """The line read with ``schema``; NULL unless it is exactly one complete JSON object."""
    line = F.col(line) if isinstance(line, str) else line
    field, mark = schema.fieldNames()[0], F.xxhash64(line).cast("string")
    both = F.concat(F.lit("["), line, F.lit(f',{{"{field}":"'), mark, F.lit('"}]'))

    def complete(read: Column) -> Column:
        return (F.size(read) == 2) & (F.get(read, F.lit(1))[field].cast("string") == mark)

    # The filter names the parsed array once, so each line is parsed once.
    read = F.filter(F.array(F.from_json(both, T.ArrayType(schema), STRICT)), complete)
    return F.get(F.get(read, F.lit(0)), F.lit(0))


def is_json_object(line: Column | str) -> Column:
    """True when a line is exactly one complete JSON object (never NULL)."""
    return json_object(line, T.StructType().add("mark", "string")).isNotNull()


def is_blank_line(line: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(r"^\s*$")
