"""Text expressions: white-space tokens and their hashed dimensions, globs and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a slug: Unicode letters, Unicode numbers and the hyphen.
SLUG_DROP = r"[^\p{L}\p{N}-]"

# One glob token: a bracket set (a ']' right after '[' or '[!' is a member),
# a wildcard, or any single character.
GLOB_WILDCARD = r"(?s)\[!?+.[^\]]*\]|[*?]"
_GLOB_TOKEN = GLOB_WILDCARD + "|."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_tokens(c: Column | str) -> Column:
    """White-space separated tokens, empty strings removed; null stays null."""
    return F.array_remove(F.split(_col(c), r"\s+"), "")


def token_dimension(token: Column, dims: int) -> Column:
    """The hashing embedder's dimension of a token: the first eight hex digits
    of its UTF-8 MD5 digest read as a number, modulo ``dims``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(dims)).cast("int")


def hashed_dimensions(c: Column | str, dims: int = 64) -> Column:
    """The dimension of every lower-cased token of a text."""
    return F.transform(ws_tokens(F.lower(_col(c))), lambda t: token_dimension(t, dims))


def glob_to_regex(glob: Column | str) -> Column:
    """Translate a shell glob column into an anchored Java regular expression.

    ``*`` is any run of characters, ``?`` one character, ``[abc]`` / ``[!abc]``
    a set or its complement (ranges allowed); everything else is literal.
    An unclosed ``[`` is a literal bracket, and a reversed range matches nothing.
    """
    tokens = F.regexp_extract_all(_col(glob), F.lit(_GLOB_TOKEN), 0)

    def translate(t: Column) -> Column:
        body = F.substring(t, 2, F.length(t) - 2)
        negated = body.startswith("!")
        members = F.when(negated, F.substring(body, 2, F.length(body))).otherwise(body)
        # single members and ranges; a range whose ends are reversed has no members
        parts = F.filter(
            F.regexp_extract_all(members, F.lit("(?s).-.|."), 0),
            lambda m: (F.length(m) == 1) | (F.substring(m, 1, 1) <= F.substring(m, 3, 1)),
        )
        escaped = F.transform(parts, lambda m: F.when(m == "-", "\\-").otherwise(F.regexp_replace(m, r"([\\\[\]&^])", r"\\$1")))
        bracket = F.when(F.size(parts) == 0, F.when(negated, ".").otherwise("(?!)")).otherwise(
            F.concat(F.lit("["), F.when(negated, F.lit("^")).otherwise(F.lit("")), F.array_join(escaped, ""), F.lit("]"))
        )
        literal = F.when(t.rlike(r"^[\p{L}\p{N} ]$"), t).otherwise(F.concat(F.lit("\\"), t))
        return (
            F.when(t == "*", F.lit(".*"))
            .when(t == "?", F.lit("."))
            .when((F.length(t) >= 2) & t.startswith("[") & t.endswith("]"), bracket)
            .otherwise(literal)
        )

    return F.concat(F.lit("(?s)^"), F.array_join(F.transform(tokens, translate), ""), F.lit("$"))


def word_slug(c: Column | str, cut_at_at: bool = True, lower: bool = False) -> Column:
    """URL-safe name: optionally cut at the first '@' and lower-case, dots to
    hyphens, then keep only Unicode letters, numbers and hyphens."""
    s = _col(c)
    if cut_at_at:
        s = F.substring_index(s, "@", 1)
    if lower:
        s = F.lower(s)
    return F.regexp_replace(F.replace(s, F.lit("."), F.lit("-")), SLUG_DROP, "")
