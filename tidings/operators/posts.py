"""Keyword tracking over a stream or table of posts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The keywords the post tracker follows by default.
DEFAULT_KEYWORDS = ("python", "javascript", "ruby")


def keyword_pattern(keywords) -> str:
    """A Java regular expression matching any keyword as a whole word.

    Words are maximal runs of Unicode letters and digits, so a keyword must
    not touch a letter or digit on either side. Matching ignores case under
    Unicode rules.
    """
    alternatives = "|".join(re.escape(k) for k in keywords)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"


WORD = r"[\p{L}\p{N}]+"


def track_keywords(posts: DataFrame, keywords=DEFAULT_KEYWORDS,
                   text_col: str = "text") -> DataFrame:
    """Posts containing any keyword as a whole word; NULL text never matches.

    A word is a maximal run of Unicode letters and digits, compared with the
    keywords after Unicode lower-casing. A case-insensitive regular
    expression first discards, in one JVM scan that stops at the first hit,
    every post that cannot match; only the remaining candidates are split
    into words for the exact comparison. Works on batch and stream.
    """
    if not keywords:
        return posts.limit(0)
    wanted = [k.lower() for k in keywords]
    text = F.col(text_col)
    exact = F.exists(F.regexp_extract_all(text, F.lit(WORD), 0),
                     lambda w: F.lower(w).isin(wanted))
    return posts.filter(text.rlike(keyword_pattern(keywords)) & exact)
