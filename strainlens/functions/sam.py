"""SQL expressions for SAM records with the columns ``flag``, ``pos``, ``cigar`` and ``bases``."""

from enum import IntFlag

from strainlens.functions.numbers import array_sum
from strainlens.functions.text import regex_fullmatch


class SamFlag(IntFlag):
    """Bits of the SAM FLAG field."""

    PAIRED = 1
    PROPER_PAIR = 2
    UNMAPPED = 4
    MATE_UNMAPPED = 8
    REVERSE = 16
    MATE_REVERSE = 32
    FIRST_MATE = 64
    SECOND_MATE = 128
    SECONDARY = 256
    FAILED = 512
    DUPLICATE = 1024
    SUPPLEMENTARY = 2048


def has_flag(flags: SamFlag) -> str:
    """Check whether any of ``flags`` is set."""
    return f"((flag & {flags.value}) != 0)"


def lacks(flags: SamFlag) -> str:
    """Check whether none of ``flags`` is set."""
    return f"((flag & {flags.value}) = 0)"


IS_MAPPED = lacks(SamFlag.UNMAPPED)
IS_PRIMARY = lacks(SamFlag.SECONDARY | SamFlag.SUPPLEMENTARY)

# CIGAR operations that align read bases to the reference, consume the read, and consume the reference.
ALIGNING = "M=X"
READ_CONSUMING = "M=XIS"
GENOME_CONSUMING = "M=XDN"

# Most records are a single match over the whole read. Checking for that first avoids regex matching on them.
_IS_SIMPLE_CIGAR = "(bases != '' AND cigar = concat(length(bases), 'M'))"

_OP_LENGTH_PATTERN = r"(?!0+\D)\d{1,9}"
_CIGAR_PATTERN = rf"(?=.*[{ALIGNING}])(?:{_OP_LENGTH_PATTERN}[SH])*+(?:{_OP_LENGTH_PATTERN}[MIDNP=X])++(?:{_OP_LENGTH_PATTERN}[SH])*+"
HAS_VALID_CIGAR = (
    f"coalesce({_IS_SIMPLE_CIGAR} OR {regex_fullmatch('cigar', _CIGAR_PATTERN)}, false)"
)


def _sum_op_lengths(pattern: str, if_simple: str) -> str:
    lengths = f"regexp_extract_all(cigar, r'{pattern}')"
    return f"if({_IS_SIMPLE_CIGAR}, {if_simple}, {array_sum(lengths, 'try_cast(item AS int)')})"


READ_SPAN = _sum_op_lengths(rf"(\d+)[{READ_CONSUMING}]", "length(bases)")
GENOME_SPAN = _sum_op_lengths(rf"(\d+)[{GENOME_CONSUMING}]", "length(bases)")
LEADING_CLIP = _sum_op_lengths(r"\G(\d+)[SH]", "0")
TRAILING_CLIP = _sum_op_lengths(r"(\d+)[SH](?=[\dSH]*+\z)", "0")


def is_op_in(operation: str, operations: str) -> str:
    """Check whether a CIGAR operation is one of ``operations``."""
    return f"contains('{operations}', {operation})"


def _cigar_op_struct(
    op: str, size: str, read_pos: str, genome_pos: str, after_aligning: str
) -> str:
    return f"""struct({op} AS op, {size} AS size, {read_pos} AS read_pos, {genome_pos} AS genome_pos,
                      {after_aligning} AS after_aligning)"""


_PREVIOUS_OP = "element_at(walked, -1)"
_NEXT_OP = _cigar_op_struct(
    "right(step, 1)",
    "try_cast(left(step, length(step) - 1) AS int)",
    f"{_PREVIOUS_OP}.read_pos + if({is_op_in(f'{_PREVIOUS_OP}.op', READ_CONSUMING)}, {_PREVIOUS_OP}.size, 0)",
    f"{_PREVIOUS_OP}.genome_pos + if({is_op_in(f'{_PREVIOUS_OP}.op', GENOME_CONSUMING)}, {_PREVIOUS_OP}.size, 0)",
    is_op_in(f"{_PREVIOUS_OP}.op", ALIGNING),
)

# The CIGAR operations of a valid record, with their 1-based start positions in the read and the reference.
# The accumulator starts with a zero-length padding operation, which stays in the array as a no-op.
CIGAR_OPERATIONS = rf"""if({_IS_SIMPLE_CIGAR},
    array({_cigar_op_struct("'M'", "length(bases)", "1", "pos", "false")}),
    aggregate(regexp_extract_all(cigar, r'\d+\D', 0),
              array({_cigar_op_struct("'P'", "0", "1", "pos", "false")}),
              (walked, step) -> concat(walked, array({_NEXT_OP}))))"""
