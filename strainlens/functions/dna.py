"""SQL expressions for DNA sequences."""

from strainlens.functions.text import ascii_upper, is_ascii

BASES = "ACGT"

# Placeholder for window positions that fall outside the sequence.
PADDING_CHAR = "#"


def normalise_bases(bases: str) -> str:
    """Uppercase ``bases`` and replace every character other than A, C, G and T with N."""
    return f"regexp_replace({ascii_upper(bases)}, '[^{BASES}]', 'N')"


def mask_non_ascii(bases: str) -> str:
    """Replace non-ASCII characters with N so that byte offsets match sequence positions."""
    return rf"if({is_ascii(bases)}, {bases}, regexp_replace({bases}, r'[^\x00-\x7F]', 'N'))"


def reverse_complement(bases: str) -> str:
    """Return the reverse complement of ``bases``."""
    return f"reverse(translate({bases}, 'ACGTacgt', 'TGCAtgca'))"


def count_bases(bases: str, target_bases: str) -> str:
    """Count occurrences of any of ``target_bases``, ignoring case."""
    remaining = bases
    for base in target_bases.upper() + target_bases.lower():
        remaining = f"replace({remaining}, '{base}')"
    return f"(octet_length({bases}) - octet_length({remaining}))"


def decode_kmer(kmer: str, k: int) -> str:
    """Decode an integer k-mer, packed at two bits per base, into a string."""
    return f"translate(lpad(conv({kmer}, 10, 4), {k}, '0'), '0123', '{BASES}')"
