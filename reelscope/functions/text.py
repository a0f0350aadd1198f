"""Text expressions: white-space stripping, HTML element text, tokens.

All of these are JVM-side Spark expressions (regular expressions in Java
syntax), so they stay inside whole-stage code generation and never ship
rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (NBSP, U+3000, tabs and newlines included;
# Spark's trim only removes ASCII spaces).
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"

# HTML entities decoded in element text, in decoding order; "&amp;" goes last
# so that "&amp;lt;" decodes once to "&lt;".
HTML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)

# Word tokens by script: runs of Hangul syllables, Hangul jamo, Latin letters
# (optionally with an apostrophe and ASCII letters, as in "isn't"), ASCII
# digits, or any other non-white-space characters.
TOKEN_PATTERN = (
    r"[가-힣]+"
    r"|[ㄱ-ㅣ]+"
    r"|[A-Za-zÀ-ÖØ-öø-ɏ]+(?:'[A-Za-z]+)?"
    r"|[0-9]+"
    r"|[^\p{IsWhite_Space}가-힣ㄱ-ㅣA-Za-zÀ-ÖØ-öø-ɏ0-9]+"
)

# A token made only of punctuation and symbols.
_PUNCT_ONLY = r"^[\p{P}\p{S}]+$"
# A token holding at least one letter or digit.
_HAS_WORD_CHAR = r"[\p{L}\p{N}]"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")


def collapse_ws(c: Column) -> Column:
    """Strip both ends and turn inner white-space runs into one space."""
    return F.regexp_replace(strip_ws(c), r"(?U)\s+", " ")


def decode_entities(c: Column) -> Column:
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def element_text(fragment: Column) -> Column:
    """Descendant text of an HTML fragment: tags removed, entities decoded, stripped."""
    return strip_ws(decode_entities(F.regexp_replace(fragment, r"<[^>]*>", "")))


def tokenize(text: Column) -> Column:
    """Script-boundary tokens of a text, case kept; null text gives an empty list."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens, dropping those made only of punctuation or symbols."""
    return F.filter(
        F.transform(tokenize(text), lambda t: F.lower(t)),
        lambda t: ~t.rlike(_PUNCT_ONLY),
    )


def alnum_tokens(text: Column) -> Column:
    """Lower-cased tokens that hold at least one letter or digit."""
    return F.filter(
        F.transform(tokenize(text), lambda t: F.lower(t)),
        lambda t: t.rlike(_HAS_WORD_CHAR),
    )


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")


# DuckDB (RE2) rendering of TOKEN_PATTERN; white space spelled out as the
# Unicode White_Space set.
TOKEN_PATTERN_SQL = (
    r"[가-힣]+|[ㄱ-ㅣ]+|[A-Za-zÀ-ÖØ-öø-ɏ]+(?:'[A-Za-z]+)?|[0-9]+"
    r"|[^\x{9}-\x{D}\x{85}\p{Z}가-힣ㄱ-ㅣA-Za-zÀ-ÖØ-öø-ɏ0-9]+"
)


def tokens_sql(text: str) -> str:
    pattern = TOKEN_PATTERN_SQL.replace("'", "''")
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


def default_if_absent(c: Column, placeholder: str) -> Column:
    """The crawler's placeholder text for a missing element (an empty element stays empty)."""
    return F.coalesce(c, F.lit(placeholder))


def absolute_url(href: Column, origin: str) -> Column:
    """Site origin followed by a relative link; NULL without a link."""
    return F.when(href.isNotNull(), F.concat(F.lit(origin), href))


def rewrite_url(url: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` (no regular expression), e.g. film page -> ratings page."""
    return F.replace(url, F.lit(old), F.lit(new))


def join_tokens(tokens: Column) -> Column:
    """Tokens joined with single spaces."""
    return F.array_join(tokens, " ")
