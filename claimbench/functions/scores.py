"""Column expressions that read essentiality scores and turn them into predictions.

The scorer stores its essentiality likelihood as text. Most values are decimals such as
``0.70``, but the column also holds words, percentages, decimal commas and padded
values. A text is a number when the whole of it is an optional sign followed by digits
with an optional point (or a point and digits) and an optional exponent, or one of the
words ``inf``, ``infinity`` and ``nan`` in any case. Everything is built from Spark's
own expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number grammar of score text, for Java regular expressions (``\z`` is the very end,
# so a trailing line break does not slip through as ``$`` would let it).
NUMBER_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\z"
# The same grammar with blanks allowed around the number, as a database cast accepts it.
PADDED_NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*\z"

DEFAULT_THRESHOLD = 0.7

# The number grammar for whole-text matching in SQL engines with RE2 syntax.
NUMBER_REGEX_SQL = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(text: str | Column) -> Column:
    """Remove white space at both ends (spaces, tabs and line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def _number_value(text: Column) -> Column:
    """The double a text of the number grammar denotes (the text is known to match)."""
    lowered = F.lower(text)
    return (
        F.when(lowered.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(lowered.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .when(lowered.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
        .otherwise(text.try_cast("double"))
    )


def is_number_text(text: str | Column, allow_blanks: bool = False) -> Column:
    """True when the text is a number under the score grammar; null text gives false."""
    pattern = PADDED_NUMBER_PATTERN if allow_blanks else NUMBER_PATTERN
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def parse_score(text: str | Column, allow_blanks: bool = False) -> Column:
    """Score text to double; null, malformed or (unless allowed) padded text gives null."""
    c = _col(text)
    value = _number_value(trim_blanks(c) if allow_blanks else c)
    return F.when(is_number_text(c, allow_blanks), value).cast("double")


def parse_score_strict(text: str | Column, context: str = "score") -> Column:
    """Score text to double the way a database cast does: blanks around the number are
    allowed, null stays null, and any other text fails the query with an error."""
    c = _col(text)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(is_number_text(c, allow_blanks=True), _number_value(trim_blanks(c)))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {context} text: '"), c, F.lit("'"))))
        .cast("double")
    )


def predict(score: str | Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the score is strictly above the threshold, else 0; a null score counts as 0.0.

    Spark orders NaN above every number, so NaN and positive infinity predict 1.
    """
    return (F.coalesce(_col(score), F.lit(0.0)) > F.lit(float(threshold))).cast("int")


def score_form(text: str | Column) -> Column:
    """Classify score text: null, empty, number (finite), special (NaN or infinite),
    padded (a number only after trimming blanks) or other."""
    c = _col(text)
    value = parse_score(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit("number"))
        .when(value.isNotNull(), F.lit("special"))
        .when(is_number_text(trim_blanks(c)), F.lit("padded"))
        .otherwise(F.lit("other"))
    )


def is_finite(value: str | Column) -> Column:
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
