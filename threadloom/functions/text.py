"""Text rendering and whole-word keyword search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries: every character that is not a Unicode letter or digit.
NON_WORD = r"[^\p{L}\p{N}]+"


def fill_missing_author(author: Column) -> Column:
    """The author, or the literal 'Null' when missing."""
    return F.coalesce(author, F.lit("Null"))


def comment_line(forum: Column, author: Column, body: Column) -> Column:
    """Community, author ('Null' when missing) and body joined by single spaces."""
    return F.concat_ws(" ", forum, fill_missing_author(author), F.coalesce(body, F.lit("")))


def escape_line(value: Column) -> Column:
    """Escape backslash, line feed and carriage return so the value fits on one line."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def row_text(*cols: str | Column) -> Column:
    """Values joined by single spaces, NULL written as 'None', each one escaped."""
    parts = [
        F.coalesce(escape_line((F.col(c) if isinstance(c, str) else c).cast("string")), F.lit("None"))
        for c in cols
    ]
    return F.concat_ws(" ", *parts)


def words(text: Column) -> Column:
    """Lower-cased words of a text, split at every non-letter, non-digit character."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), NON_WORD)


def mentions_any(texts: list[Column], keywords: list[str]) -> Column:
    """True when any text holds any keyword as a whole word, ignoring case."""
    terms = F.array(*[F.lit(k.lower()) for k in keywords])
    hits = [F.arrays_overlap(words(t), terms) for t in texts]
    out = F.coalesce(hits[0], F.lit(False))
    for h in hits[1:]:
        out = out | F.coalesce(h, F.lit(False))
    return out
