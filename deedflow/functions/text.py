"""Column expressions for text: white-space stripping and title case.

All of these are built-in Spark expressions, so they run inside the JVM and stay in
whole-stage code generation (the title case uses a higher-order function, which Spark
evaluates in place without leaving the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# information separators U+001C to U+001F, which Java's \s leaves out.
SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

_EDGE_SPACE = r"(?U)^" + SPACE_CLASS + r"+|" + SPACE_CLASS + r"+$"
_SPACE_AROUND_SEMICOLON = r"(?U)" + SPACE_CLASS + r"*;" + SPACE_CLASS + r"*"

# Letters that have case (upper, lower or title case), as Python's "cased".
CASED = r"[\p{IsUppercase}\p{IsLowercase}\p{Lt}]"
NOT_CASED = r"[^\p{IsUppercase}\p{IsLowercase}\p{Lt}]"
# A zero-width point where a cased letter follows a character that is not one.
_WORD_START = r"(?<=" + NOT_CASED + r")(?=" + CASED + r")"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, the way Python's str.strip() does."""
    return F.regexp_replace(c, F.lit(_EDGE_SPACE), F.lit(""))


def strip_fields(line: Column) -> Column:
    """Strip white space around every ';'-separated field of a line in one pass.

    Equivalent to splitting, stripping each field and joining again, but it needs two
    regular-expression passes over the line instead of one per field.
    """
    return strip_space(F.regexp_replace(line, F.lit(_SPACE_AROUND_SEMICOLON), F.lit(";")))


def split_semicolons(line: Column) -> Column:
    """Split on every ';' with no quoting, keeping empty and trailing fields."""
    return F.split(line, ";", -1)


# Text made only of cased letters and plain spaces: words start only after a space.
_LETTERS_AND_SPACES = r"^[\p{IsUppercase}\p{IsLowercase}\p{Lt} ]*\z"


def _title_case_general(c: Column) -> Column:
    # Each piece starts at a word start and holds no space before a letter, so
    # ``initcap`` title-cases exactly its first character (with the title-case
    # mapping, so a ligature such as dz becomes Dz, as in Python).
    pieces = F.split(F.lower(c), _WORD_START, -1)
    return F.array_join(F.transform(pieces, F.initcap), "")


def title_case(c: Column) -> Column:
    """Python's str.title(): a cased letter after any non-cased character starts a word.

    Lower-cases the text, cuts it before every word start and title-cases the first
    character of each piece. Unlike ``initcap`` this gives ``O'Connor``,
    ``Brighton-Le-Sands`` and ``3Rd``. Text of only letters and plain spaces, the
    common case, has words only at spaces, where ``initcap`` gives the same result
    at half the cost. Null stays null and empty stays empty.
    """
    return F.when(c.rlike(_LETTERS_AND_SPACES), F.initcap(c)).otherwise(_title_case_general(c))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))
