"""Feed column types, with their validation rules and casts from raw strings.

Spark's casts are more lenient than the feed formats (they parse `2018` as a timestamp), so values
are first matched against a regex. Parsing uses `try_cast`, so results are the same with and
without ANSI mode. Expressions are Spark SQL strings built from a column name.
"""

from dataclasses import dataclass

# Accepted formats, excluding surrounding whitespace.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?"


@dataclass(frozen=True)
class TextType:
    """A string of at most `max_length` code points, staged unchanged."""

    max_length: int
    sql_type = "string"
    reason = "too_long"

    def accepts(self, column: str, typed_expr: str | None = None) -> str:
        """Return a SQL predicate that validates a non-empty value."""
        return f"length({column}) <= {self.max_length}"

    def typed(self, column: str) -> str:
        """Return the column unchanged, since strings need no cast."""
        return column


@dataclass(frozen=True)
class ParsedType:
    """A numeric or timestamp type. Empty strings are staged as null."""

    sql_type: str
    reason: str
    pattern: str
    conversion: str = "try_cast({column} AS {sql_type})"

    def accepts(self, column: str, typed_expr: str | None = None) -> str:
        """Return a SQL predicate that validates the format and range of a non-empty value.

        Pass `typed_expr` to reuse a value that has already been cast.
        """
        typed_expr = typed_expr or self.typed(column)
        return rf"({column} RLIKE r'\A\s*{self.pattern}\s*\z' AND {typed_expr} IS NOT NULL)"

    def typed(self, column: str) -> str:
        """Return a SQL expression that casts a valid string to `sql_type`."""
        return self.conversion.format(column=column, sql_type=self.sql_type)


ColumnType = TextType | ParsedType

INTEGER = ParsedType("int", "bad_integer", INTEGER_PATTERN)
TIMESTAMP = ParsedType("timestamp_ntz", "bad_timestamp", TIMESTAMP_PATTERN)

# Even try_cast fails the task on an exponent such as 1e-999999999, so values in scientific
# notation are range-checked as doubles before the exact cast to decimal.
DECIMAL = ParsedType(
    "decimal(10,2)",
    "bad_decimal",
    DECIMAL_PATTERN,
    """CASE
        WHEN NOT (contains({column}, 'e') OR contains({column}, 'E'))
            THEN try_cast({column} AS {sql_type})
        WHEN abs(try_cast({column} AS double)) < 1e-3 THEN cast(0 AS {sql_type})
        WHEN abs(try_cast({column} AS double)) < 1e9 THEN try_cast({column} AS {sql_type})
    END""",
)
