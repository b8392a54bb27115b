"""Parse the text cells of an export into typed values. Unparseable cells become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

from gradeloom.export_format import MARKED_FLAG
from gradeloom.model import POINTS_TYPE

_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,8}(?:[.,][0-9]+)? *\z"


def text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is empty."""
    return when(cell != "", cell)


def number(cell: Column) -> Column:
    """Parse a number with a decimal comma or point, rounding half up to four decimals.

    Most cells are a single digit and take a fast path that skips the regex and the decimal parser.
    """
    is_digit = (octet_length(cell) == 1) & cell.between("0", "9")
    normalised = replace(cell, lit(","), lit("."))
    return when(is_digit, cell.try_cast("tinyint").cast(POINTS_TYPE)).when(
        cell.rlike(_NUMBER_PATTERN), normalised.try_cast(POINTS_TYPE)
    )


def whole_number(cell: Column) -> Column:
    """Parse an integer. Numbers with a fractional part become null."""
    value = number(cell)
    return when(value == floor(value), value.cast("int"))


def is_marked(cell: Column) -> Column:
    """Check whether the flag indicates that marking is finished. Never returns null."""
    return cell.eqNullSafe(MARKED_FLAG)


def usable_cut(cut_pct: Column) -> Column:
    """The cut if it lies strictly between 0 and 100 percent, the range that gives a scale."""
    return when((cut_pct > 0) & (cut_pct < 100), cut_pct.cast("double"))


def typed_cut(cell: Column) -> Column:
    """Parse the cut score entered with an upload. Unlike points, it cannot use a decimal comma."""
    return when(~cell.contains(","), usable_cut(number(cell)))


def words(cell: Column) -> Column:
    """Tokenise text into lowercase runs of Unicode letters and digits."""
    return regexp_extract_all(lower(cell), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
