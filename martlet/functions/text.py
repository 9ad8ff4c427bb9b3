"""Normalization and tokenization for fuzzy matching of free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName

# Maps accented lowercase Latin letters to their base letters, using Unicode NFD decomposition.
UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter)) != letter
}


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents and punctuation, and separate words with single spaces."""
    unaccented = F.translate(
        F.lower(text), "".join(UNACCENTED_LETTERS), "".join(UNACCENTED_LETTERS.values())
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the normalized text, space-padded at both ends."""
    padded = F.concat(F.lit(" "), normalize_text(text), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))


def long_words(text: ColumnOrName) -> Column:
    """Return distinct normalized words of 4+ letters. Shorter words rarely indicate a topic."""
    return F.array_distinct(
        F.regexp_extract_all(normalize_text(text), F.lit(r"\p{L}{4,}"), 0)
    )
