"""SQL expressions for parsing, rounding and formatting numbers."""

from strainlens.functions.text import regex_fullmatch

DECIMAL_PATTERN = r"\d+(?:\.\d+)?"


def parse_number(
    text: str, pattern: str = DECIMAL_PATTERN, data_type: str = "double"
) -> str:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern`` and fits the type; otherwise return null."""
    return (
        f"if({regex_fullmatch(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
    )


def round_half_even(value: str, decimals: int) -> str:
    """Round as NumPy does: scale, round half to even and scale back, all in double precision.

    Spark's ``round`` and ``bround`` use the decimal representation and give different results near a tie.
    """
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def format_decimal(value: str, decimals: int) -> str:
    """Format ``value`` in fixed-point notation with one to ``decimals`` decimal places, trimming trailing zeros."""
    return rf"regexp_replace(string(try_cast({value} AS decimal(38, {decimals}))), r'(\.\d+?)0+\z', '$1')"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def array_sum(array: str, item_expr: str, zero: str = "0L") -> str:
    """Sum ``item_expr``, an expression over ``item``, across the elements of ``array``."""
    return f"aggregate({array}, {zero}, (subtotal, item) -> subtotal + ({item_expr}))"
