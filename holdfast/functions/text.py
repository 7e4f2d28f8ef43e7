"""SQL expressions for normalising, hashing and parsing text."""

from itertools import pairwise

from holdfast.functions.sql import literal

_WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_WORD_START_PATTERN = r"(?<!\p{L})(?=\p{L})"


def strip(text: str) -> str:
    """Strip all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def title_case(text: str) -> str:
    """Capitalise each run of letters. Unlike ``initcap``, this converts 'pro-annual' to 'Pro-Annual'."""
    words = f"split({text}, {literal(_WORD_START_PATTERN)})"
    return f"array_join(transform({words}, run -> upper(left(run, 1)) || lower(substr(run, 2))), '')"


def md5_bucket(text: str, num_buckets: int) -> str:
    """Hash text to a bucket by taking its MD5 digest as a 128-bit integer modulo ``num_buckets``.

    SQL has no 128-bit integer, so the digest is split in three parts, each weighted by its place value modulo ``num_buckets``.
    """
    parts = []
    for start, end in pairwise((0, 10, 21, 32)):
        hex_digits = f"substr(md5({text}), {start + 1}, {end - start})"
        parts.append(
            f"bigint(conv({hex_digits}, 16, 10)) % {num_buckets} * {16 ** (32 - end) % num_buckets}"
        )
    return f"(({' + '.join(parts)}) % {num_buckets})"


def parse_json(text: str, data_type: str, single_quotes: bool = False) -> str:
    """Parse text as exactly one JSON value of the given type, returning null for anything else.

    Plain ``from_json`` ignores trailing content and reads a bare object as a single-element array. To reject
    both, the text is wrapped as the only element of an array, followed by a sentinel field that must be parsed.
    """
    wrapped = f"""'{{"items":[' || {text} || '],"end":1}}'"""
    options = f"map('allowSingleQuotes', '{str(single_quotes).lower()}')"
    parsed = f"from_json({wrapped}, {literal(f'items array<{data_type}>, end int')}, {options})"
    return f"transform(array({parsed}), whole -> if(whole.end = size(whole.items), whole.items[0], NULL))[0]"
