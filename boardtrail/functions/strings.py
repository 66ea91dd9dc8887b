"""Whitespace and case normalization shared by hashing, text cleaning and title matching."""

import string
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    endswith,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    replace,
    translate,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# Listed explicitly because Java's \s also matches the vertical tab.
WHITE_SPACE = r"[ \t\n\f\r]"

WORD_CHARACTERS = r"\p{L}\p{Nd}"
WORD = f"[{WORD_CHARACTERS}]+"
WORD_END = f"(?![{WORD_CHARACTERS}])"
# Java's lookbehind uses whole code points only if the pattern itself contains one above U+FFFF.
# U+10400 is already matched as a letter, so including it has no other effect.
WORD_START = f"(?<![{WORD_CHARACTERS}\U00010400])"


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators.

    A right trim makes Spark index every character, so it is applied only to values that end in a space.
    """
    spaces = lit(SPACE_SEPARATORS)
    ends_in_space = reduce(
        or_, (endswith(text, lit(space)) for space in SPACE_SEPARATORS)
    )
    return when(ends_in_space, btrim(text, spaces)).otherwise(ltrim(text, spaces))


def replace_each(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def collapse_runs(text: Column | str, char_class: str) -> Column:
    """Collapse each run of ``char_class`` to one space. Single spaces, by far the most common case, are skipped."""
    return regexp_replace(text, f"{char_class}(?:{char_class}+|(?<! ))", " ")


def collapse_white_space(text: Column | str) -> Column:
    """Collapse each run of whitespace, including line breaks, to one space."""
    return collapse_runs(text, WHITE_SPACE)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, including empty leading and trailing ones. Empty text counts as one."""
    return regexp_count(text, lit(f"{WHITE_SPACE}+")).cast("bigint") + 1
