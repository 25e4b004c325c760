"""Hashtag tokens and keyword words.

Hashtags follow the live job's split exactly: the text is cut on the space character U+0020 only,
and every non-empty token whose first character is ``#`` is a tag, kept byte for byte (case,
punctuation, newlines and tabs inside the token, any script, a bare ``#``).

Keyword words are case-insensitive whole words: text is cut on runs of characters that are
not Unicode letters, digits or ``_``, and each piece is then lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of hashtag tokens: one U+0020 (a regex; runs of spaces give empty tokens, dropped).
TAG_SEPARATOR = " "
TAG_PREFIX = "#"
# Keyword words are split on runs of anything that is not a letter, a digit or an underscore.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


def hashtags(text: Column | str) -> Column:
    """Array of the hashtag tokens of ``text`` in order, repeats kept; null text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(text, TAG_SEPARATOR, -1), lambda t: t.startswith(TAG_PREFIX))


def words(text: Column | str) -> Column:
    """Distinct lower-cased words of ``text``; null text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.filter(F.split(text, WORD_SEPARATOR, -1), lambda w: F.length(w) > 0)
    return F.array_distinct(F.transform(pieces, F.lower))
