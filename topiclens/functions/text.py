"""Text expressions over Spark columns.

Everything here is a built-in Spark expression (regexes, higher-order array
functions), so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITE_SPACE_RUN = f"[{WHITE_SPACE}]+"
WHITE_SPACE_CHARACTERS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
EDGE_WHITE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# Escapes left behind by JSON-escaped HTML: the two-character sequences
# backslash-r and backslash-n first, then any other backslash.
ESCAPED_LINE_BREAK = r"\\[rn]"
BACKSLASH = r"\\"

# Comments, scripts and styles with their contents, each up to its first
# closing mark or to the end of the text when it is never closed.
HIDDEN_BLOCKS = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b.*?(?:</script\s*>|\z)"
    r"|<style\b.*?(?:</style\s*>|\z)"
)
# Any remaining tag: '<' followed by a letter, '/' or '!' up to the next '>'.
TAG = r"<[A-Za-z/!][^>]*>"

# Named entities decoded before numeric ones; '&amp;' is decoded last.
NAMED_ENTITIES = [
    ("&nbsp;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&middot;", "·"),
    ("&copy;", "©"),
]

PUNCT_OR_SYMBOL = r"[\p{P}\p{S}]"
ASCII_LETTER_DIGIT_COMMA = r"[A-Za-z0-9,]"
# What the Chinese cleaning profile deletes from a token.
CJK_TOKEN_NOISE = r"[\p{P}\p{S}A-Za-z]"
# Markers left by an upstream tagger in segmented text.
SEGMENT_MARKERS = r"\[ t \]|\[ \\/t \]"


def repair_escapes(c: Column) -> Column:
    """Delete literal ``\\r`` and ``\\n`` sequences, then every other backslash."""
    c = F.regexp_replace(c, ESCAPED_LINE_BREAK, "")
    return F.regexp_replace(c, BACKSLASH, "")


def strip_hidden_blocks(c: Column) -> Column:
    return F.regexp_replace(c, HIDDEN_BLOCKS, "")


def tags_to_spaces(c: Column) -> Column:
    return F.regexp_replace(c, TAG, " ")


def _decode_reference(p: Column) -> Column:
    """Decode the text that follows one '&#': a decimal or hex code point and
    its ';'. Anything else, and code points that are not Unicode scalar values,
    are kept as written. Leading zeros do not count."""
    dec = F.regexp_extract(p, r"^0*([0-9]{1,7});", 1)
    hexa = F.regexp_extract(p, r"^[xX]0*([0-9a-fA-F]{1,6});", 1)
    cp = F.when(dec != "", dec.cast("long")).when(
        hexa != "", F.conv(hexa, 16, 10).cast("long")
    )
    rest_from = F.instr(p, ";") + 1
    valid = cp.isNotNull() & (cp >= 1) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.conv(cp.cast("string"), 10, 16), 8, "0")), "UTF-32")
    return F.when(valid, F.concat(char, F.substr(p, rest_from))).otherwise(
        F.concat(F.lit("&#"), p)
    )


def decode_entities(c: Column) -> Column:
    """Decode the supported named entities, decimal and hex character
    references, then ``&amp;`` last."""
    for name, value in NAMED_ENTITIES:
        c = F.replace(c, F.lit(name), F.lit(value))
    parts = F.split(c, "&#", -1)
    tail = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    decoded = F.concat(
        F.element_at(parts, 1), F.array_join(F.transform(tail, _decode_reference), "")
    )
    decoded = F.when(F.size(parts) > 1, decoded).otherwise(c)
    return F.replace(decoded, F.lit("&amp;"), F.lit("&"))


def collapse_white_space(c: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim."""
    return F.trim(F.regexp_replace(c, WHITE_SPACE_RUN, " "))


def extract_text(html: Column) -> Column:
    """Plain text of an HTML page or fragment, in five steps: repair escapes,
    drop comments, scripts and styles, turn tags into spaces, decode entities,
    collapse white space."""
    c = repair_escapes(html)
    c = strip_hidden_blocks(c)
    c = tags_to_spaces(c)
    c = decode_entities(c)
    return collapse_white_space(c)


def trim_white_space(c: Column) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARACTERS))


def split_nonempty(c: Column, sep: str = " ") -> Column:
    """Split on a literal separator and drop empty pieces; null gives null."""
    return F.filter(F.split(c, _regex_quote(sep), -1), lambda t: t != "")


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def multilingual_tokens(text: Column) -> Column:
    """Script-neutral tokens: punctuation and symbols become spaces, text is
    lowercased and split on Unicode white space; null text gives no tokens."""
    spaced = F.lower(F.regexp_replace(text, PUNCT_OR_SYMBOL, " "))
    tokens = F.filter(F.split(spaced, WHITE_SPACE_RUN, -1), lambda t: t != "")
    return F.coalesce(tokens, F.array().cast("array<string>"))


def clean_cjk_tokens(tokens: Column) -> Column:
    """Delete punctuation, symbols and ASCII letters inside each token and
    drop tokens left empty. Digits stay."""
    cleaned = F.transform(tokens, lambda t: F.regexp_replace(t, CJK_TOKEN_NOISE, ""))
    return F.filter(cleaned, lambda t: t != "")


def drop_ascii_tokens(tokens: Column) -> Column:
    """Keep tokens holding no ASCII letter, digit or comma."""
    return F.filter(tokens, lambda t: ~t.rlike(ASCII_LETTER_DIGIT_COMMA))


def strip_segment_markers(text: Column) -> Column:
    return F.regexp_replace(text, SEGMENT_MARKERS, "")


def keep_terms(tokens: Column, stopwords: list[str] | None, min_chars: int = 2) -> Column:
    """Keep tokens of at least ``min_chars`` code points that are not
    stopwords; exact, case-sensitive matching, order and repeats kept.

    ``stopwords`` is a size-checked list; the membership test compiles to a
    hash set lookup inside the array filter, so no shuffle is needed.
    """
    if stopwords:
        return F.filter(
            tokens, lambda t: (F.length(t) >= min_chars) & ~t.isin(list(stopwords))
        )
    return F.filter(tokens, lambda t: F.length(t) >= min_chars)


# CRLF pairs, then punctuation and symbols, then ASCII letters.
CRLF = r"\r\n"
ASCII_LETTER = r"[A-Za-z]"
SPACE_RUN = r" {2,}"


def clean_characters(text: Column) -> Column:
    """The Chinese character profile for unsegmented text: delete CRLF
    pairs, Unicode punctuation and symbols, and ASCII letters, then collapse
    runs of spaces. Digits stay and nothing is trimmed."""
    c = F.regexp_replace(text, CRLF, "")
    c = F.regexp_replace(c, PUNCT_OR_SYMBOL, "")
    c = F.regexp_replace(c, ASCII_LETTER, "")
    return F.regexp_replace(c, SPACE_RUN, " ")


def split_tokens(text: Column) -> Column:
    """Segmented text split on spaces, each piece trimmed of white space,
    empty pieces dropped."""
    return F.filter(
        F.transform(F.split(text, " ", -1), lambda t: F.regexp_replace(t, EDGE_WHITE_SPACE, "")), lambda t: t != ""
    )
