"""Text splitting and strict field typing as column expressions.

Line-oriented inputs are cut the way a JVM ``String.split`` cuts them:
leading and inner empty tokens are kept, trailing empty tokens are dropped, a
string made only of delimiters gives no token, and an empty string gives one
empty token.  Spark's ``split`` keeps trailing empties, so the trailing run of
delimiters is removed first.

Typed fields are strict: a missing field or a value that does not parse
raises an error naming the offending value instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character a JVM String.trim removes: U+0000 through U+0020.
JVM_BLANKS = "".join(chr(code) for code in range(0x21))


def _quote(delimiter: str) -> str:
    """Quote a literal delimiter for a Java regular expression."""
    return "\\Q" + delimiter + "\\E"


def jvm_split(col: Column | str, delimiter: str = ",", regex: bool = False) -> Column:
    """Split like JVM ``String.split``: trailing empty tokens are dropped.

    ``delimiter`` is a literal unless ``regex`` is true.  Null stays null.
    """
    col = F.col(col) if isinstance(col, str) else col
    pattern = delimiter if regex else _quote(delimiter)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (col != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def jvm_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(JVM_BLANKS))


def token_at(tokens: Column, index: int) -> Column:
    """The 0-based ``index``-th token, or null when the array is shorter."""
    return F.try_element_at(tokens, F.lit(index + 1))


def _fail(what: str, shown: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{what}: "), F.coalesce(shown.cast("string"), F.lit("<missing>"))))


def is_integer(value: Column, kind: str = "bigint") -> Column:
    """True for a decimal integer (optional sign, no blanks) that fits ``kind``; never null."""
    return F.coalesce(value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast(kind).isNotNull(), F.lit(False))


def is_finite_number(value: Column) -> Column:
    """True for a finite double after JVM trimming; never null."""
    parsed = jvm_trim(value).try_cast("double")
    return F.coalesce(~F.isnan(parsed) & (F.abs(parsed) < float("inf")), F.lit(False))


def strict_long(value: Column, context: Column | None = None, what: str = "not a 64-bit integer") -> Column:
    """Parse a decimal integer (optional sign, no blanks) or fail the job."""
    return F.when(is_integer(value), value.try_cast("bigint")).otherwise(
        _fail(what, context if context is not None else value))


def strict_int(value: Column, context: Column | None = None, what: str = "not a 32-bit integer") -> Column:
    """Parse a 32-bit decimal integer (optional sign, no blanks) or fail."""
    return F.when(is_integer(value, "int"), value.try_cast("int")).otherwise(
        _fail(what, context if context is not None else value))


def strict_double(value: Column, context: Column | None = None, what: str = "not a number") -> Column:
    """Parse a finite double after JVM trimming, or fail the job."""
    return F.when(is_finite_number(value), jvm_trim(value).try_cast("double")).otherwise(
        _fail(what, context if context is not None else value))


# Anchored pattern of an unsigned decimal such as 5, 5.1, .5 or 5. -- the
# shape of a numeric-looking field; a match without any digit is rejected.
UNSIGNED_DECIMAL = r"\A[0-9]*\.?[0-9]*\z"


def numeric_tokens(tokens: Column, pattern: str = UNSIGNED_DECIMAL) -> Column:
    """Keep the tokens fully matching ``pattern``, converted to doubles.

    A matching token without a digit (``''`` or ``'.'``) fails the job, as its
    conversion would.
    """
    kept = F.filter(tokens, lambda t: t.rlike(pattern))
    return F.transform(
        kept,
        lambda t: F.when(t.rlike("[0-9]"), t.cast("double")).otherwise(
            F.raise_error(F.concat(F.lit("numeric field without digits: '"), t, F.lit("'"))).cast("double")),
    )
