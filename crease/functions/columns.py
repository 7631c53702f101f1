"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by name cleaning: ASCII letters, digits and the space.
NAME_DROP_PATTERN = "[^a-zA-Z0-9 ]"

# Report thresholds: a ball is high impact above 6 runs including extras; the
# powerplay runs through over 6; a winning margin is Medium from 50 and High
# from 100 (runs or wickets alike); a player is a veteran from age 35.
HIGH_IMPACT_RUNS = 6
POWERPLAY_LAST_OVER = 6
MEDIUM_MARGIN = 50
HIGH_MARGIN = 100
VETERAN_AGE = 35


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legal() -> Column:
    """True for a legal delivery: no wide and no no-ball.

    A NULL in either column makes the test NULL, and a filter drops the row.
    """
    return (F.col("wides") == 0) & (F.col("noballs") == 0)


def legal_flag() -> Column:
    """``is_legal`` as a non-NULL 0/1 integer, for counting legal balls."""
    return F.when(is_legal(), 1).otherwise(0)


def flag_to_bool(c: str | Column) -> Column:
    """A flag as a boolean, whether stored as 0/1, as a boolean or as text.

    Text may be true/false, t/f, yes/no, y/n or 1/0 in either case, or 1.0/0.0, as
    tools write 0/1 columns with gaps; anything else, such as the number 2, is NULL.
    """
    return F.regexp_replace(col(c).cast("string"), r"^\s*([01])\.0+\s*$", "$1").try_cast("boolean")


def is_high_impact(wicket_is_true: Column) -> Column:
    """More than six runs including extras, or a wicket credited to the bowler.

    A NULL part makes its own test unknown; the result is then false unless
    the other test holds. A plain six without extras does not qualify.
    """
    return F.coalesce(
        ((F.col("runs_scored") + F.col("extra_runs")) > HIGH_IMPACT_RUNS) | wicket_is_true,
        F.lit(False),
    )


def clean_name(c: str | Column = "player_name") -> Column:
    """Delete every character but ASCII letters, digits and space, then lower-case.

    Nothing is trimmed, so leading, trailing and double spaces stay; accented
    letters vanish.
    """
    return F.lower(F.regexp_replace(col(c), NAME_DROP_PATTERN, ""))


def batting_style(hand: str | Column = "batting_hand") -> Column:
    """``Left-Handed`` when the text contains lower-case ``left``, else ``Right-Handed``.

    The test is case-sensitive: ``Left-hand bat`` is right-handed here.
    """
    return F.when(col(hand).contains("left"), "Left-Handed").otherwise("Right-Handed")


def win_margin_band(
    margin: str | Column = "win_margin", medium: int = MEDIUM_MARGIN, high: int = HIGH_MARGIN
) -> Column:
    """``High`` from ``high``, ``Medium`` from ``medium``, else ``Low`` (NULL included)."""
    m = col(margin)
    return (
        F.when(m >= high, "High")
        .when((m >= medium) & (m < high), "Medium")
        .otherwise("Low")
    )


def exactly_equal(a: str | Column, b: str | Column) -> Column:
    """Exact equality that is false, never NULL, when either side is NULL."""
    return F.coalesce(col(a) == col(b), F.lit(False))


def veteran_status(age: str | Column = "age_as_on_match", min_age: int = VETERAN_AGE) -> Column:
    """``Veteran`` from ``min_age`` on, else ``Non-Veteran`` (NULL ages included)."""
    return F.when(col(age) >= min_age, "Veteran").otherwise("Non-Veteran")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_label(c: Column, places: int = 2) -> Column:
    """A number rounded half-to-even to ``places`` decimals, with no trailing zeros.

    ``-0.07`` stays ``-0.07``; a value that rounds to zero prints ``0``; there
    is no thousands separator.
    """
    pattern = "0." + "#" * places if places > 0 else "0"
    # Adding 0.0 turns a rounded -0.0 into 0.0 so it does not print as "-0".
    return F.call_function("format_number", F.bround(c, places) + F.lit(0.0), F.lit(pattern))
