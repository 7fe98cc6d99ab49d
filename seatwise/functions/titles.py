"""Film title normalization and format tags."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# The nine screening-format tags the report removes from titles, in the
# order they are tried (full-width parentheses).
FORMAT_TAGS = (
    "（数字）", "（数字3D）", "（数字IMAX）", "（数字IMAX3D）", "（中国巨幕）",
    "（中国巨幕立体）", "（IMAX3D）", "（IMAX 3D）", "（IMAX）",
)

# White space as the report counts it: Unicode space separators (Z, which
# includes U+00A0 and U+3000), U+0009..U+000D, U+001C..U+001F and U+0085.
WHITE_SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"


def title_pattern(format_tags=FORMAT_TAGS) -> str:
    """What to remove from a title, as one alternation for a single pass.

    A tag is removed where it stands, white space anywhere.  A tag formed only
    by removing white space, such as （数字 3D） -> （数字3D）, therefore stays.
    Tags are grouped by their first character, so that most places of a title
    need one comparison.
    """
    by_first: dict[str, list[str]] = {}
    for tag in filter(None, format_tags):
        by_first.setdefault(tag[0], []).append(re.escape(tag[1:]))
    groups = [f"{re.escape(first)}(?:{'|'.join(rest)})" for first, rest in by_first.items()]
    return "|".join([*groups, WHITE_SPACE + "+"])


def normalize_title(col, format_tags=FORMAT_TAGS) -> Column:
    """Title without the given format tags and without white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit(title_pattern(format_tags)), F.lit(""))


def trim_blank(col) -> Column:
    """Remove leading and trailing white space (same white-space set)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit("^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$"), F.lit(""))


def format_tag(col) -> Column:
    """The listed tag occurring leftmost in the raw title, the longest when
    several start at the same place, or 'none'."""
    c = F.col(col) if isinstance(col, str) else col
    found = [
        F.struct(F.locate(tag, c).alias("pos"), F.lit(-len(tag)).alias("neg_len"), F.lit(tag).alias("tag"))
        for tag in FORMAT_TAGS
    ]
    hits = F.filter(F.array(*found), lambda s: s["pos"] > 0)
    best = F.array_min(hits)
    return F.when(F.size(hits) > 0, best["tag"]).otherwise(F.lit("none"))


def any_blank(col) -> Column:
    """True when the text contains a white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(WHITE_SPACE)


