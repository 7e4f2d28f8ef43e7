"""SQL expressions for parsing, clipping and comparing numbers."""

from holdfast.functions.sql import literal

# A plain cast would also accept '1d' and hexadecimal, and is slow on invalid input.
_DECIMAL_PATTERN = r"^[-+.0-9eE\s]++\z"


def parse_number(text: str) -> str:
    """Parse decimal text as a double, returning null for anything else, such as '?', 'inf' or '1,250'.

    An exponent that overflows still yields infinity; use ``finite_or_null`` to remove it.
    """
    return f"try_cast(if({text} RLIKE {literal(_DECIMAL_PATTERN)}, {text}, NULL) AS double)"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def nan_to_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def clip(number: str, low: float, high: float) -> str:
    """Clip a number to [low, high]. The input must not be null."""
    return f"least(greatest({number}, {literal(low)}), {literal(high)})"


def round_to_nine_decimals(number: str) -> str:
    """Round to nine decimal places so that values differing only by floating-point noise compare equal."""
    return f"(rint(({number}) * 1e9) / 1e9)"


def is_probability(number: str) -> str:
    """Check whether a number is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return f"({number} >= 0 AND {number} <= 1)"
