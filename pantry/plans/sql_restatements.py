"""Building blocks for SQL restatements of the jobs.

Each job that can be stated in plain SQL has a ``*_SQL`` constant beside it.
The restatements run in DuckDB over the same tables and serve as an
independent statement of what a job returns.  These helpers spell out the
cleaning rules in that dialect: durations in minutes, lenient dates, labels
and half-up rounding (Spark rounds the shortest decimal form of a double half
up; going through a 10-place decimal reproduces that).
"""


def minutes_sql(col: str) -> str:
    def part(unit: str) -> str:
        return (
            f"CAST(coalesce(try_cast(nullif(regexp_extract({col}, '([0-9]+){unit}', 1), '')"
            f" AS INTEGER), 0) AS DOUBLE)"
        )

    return f"({part('H')} * 60 + {part('M')} + {part('S')} / 60)"


def date_sql(col: str) -> str:
    text = f"regexp_extract({col}, '^ *([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([^0-9]|$)', 1)"
    return f"(CASE WHEN {text} LIKE '0000%' THEN NULL ELSE try_cast({text} AS DATE) END)"


def half_up_sql(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {places}) AS DOUBLE)"


def label_sql(total: str) -> str:
    return (
        f"(CASE WHEN {total} < 30 THEN 'easy' WHEN {total} <= 60 THEN 'medium'"
        f" WHEN {total} > 60 THEN 'hard' END)"
    )


# Feed rows with minutes and dates cleaned (text fields stay raw).
TIMED_FEED_SQL = f"""
SELECT *, cook + prep AS total, {date_sql('datePublished')} AS published
FROM (SELECT *, {minutes_sql('cookTime')} AS cook, {minutes_sql('prepTime')} AS prep
      FROM recipe_feed) f
"""
