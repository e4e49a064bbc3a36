"""Text column functions: punctuation, description cleaning, id lists.

All of these are built-in Spark expressions (regular expressions and
higher-order array functions), so they run inside whole-stage code
generation or the JVM expression evaluator; no Python runs per row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation, the 32 characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~.
# Java's \p{Punct} is exactly this POSIX class; « » and long dashes stay.
ASCII_PUNCT = r"\p{Punct}"

# Unicode white space, used to split free text into tokens.
WHITESPACE = r"(?U)\s+"

# One element of an id list: an integer, optionally wrapped in matching
# single or double quotes with white space inside the quotes.
_ELEM = r"""(?:-?[0-9]+|'\s*-?[0-9]+\s*'|"\s*-?[0-9]+\s*")"""

# A whole id list: square brackets around comma-separated elements, with
# white space around elements and one optional trailing comma; [] is empty.
ID_LIST_BODY = r"\[\s*(?:" + _ELEM + r"(?:\s*,\s*" + _ELEM + r")*\s*,?\s*)?\]"

# Terms for content similarity: runs of two or more Unicode letters,
# digits or underscores.
TERM = r"[\p{L}\p{N}_]{2,}"

# Characters deleted from the joined actor names.
ACTOR_JUNK = "'\"[],"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=4)
def default_stopwords(language: str = "russian") -> tuple[str, ...]:
    """The standard Snowball stop-word list shipped with Spark MLlib.

    Read from the MLlib jar itself, so it needs no running JVM and is the
    same list ``StopWordsRemover.loadDefaultStopWords`` returns.
    """
    import glob
    import os
    import zipfile

    import pyspark
    resource = f"org/apache/spark/ml/feature/stopwords/{language}.txt"
    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    for jar in jars:
        with zipfile.ZipFile(jar) as z:
            if resource in z.namelist():
                words = z.read(resource).decode("utf-8").split("\n")
                return tuple(w.strip() for w in words if w.strip())
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def strip_punctuation(c: str | Column) -> Column:
    """Delete ASCII punctuation characters; other characters are kept."""
    return F.regexp_replace(_col(c), ASCII_PUNCT, "")


def normalize_text(c: str | Column, stopwords: list[str] | tuple[str, ...]) -> Column:
    """Clean free text for content features.

    Split on white space, delete ASCII punctuation from each token, lower-case
    it, drop empty tokens and stop words, and join with single spaces.  A
    NULL input gives NULL; callers fill it first.
    """
    tokens = F.split(_col(c), WHITESPACE)
    cleaned = F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, ASCII_PUNCT, "")))
    stop = list(stopwords)
    kept = F.filter(cleaned, lambda t: (t != F.lit("")) & ~t.isin(stop))
    return F.array_join(kept, " ")


def is_id_list(c: str | Column) -> Column:
    """Whether a text is an id list such as ``[3, 41]`` or ``['3', '41',]`` (NULL stays NULL)."""
    text = _col(c)
    inner = F.regexp_replace(F.regexp_extract(text, r"(?s)^\[(.*)\]\z", 1), r",\s*\z", "")
    # Element by element, so a list of any length is checked in constant depth.
    listed = F.forall(F.split(inner, ","), lambda x: x.rlike(r"^\s*" + _ELEM + r"\s*\z"))
    return text.rlike(r"^\[\s*\]\z") | listed


def parse_id_list(c: str | Column) -> Column:
    """Parse list text such as ``[3, 41]`` or ``['3', '41',]`` to ``array<bigint>``.

    Order and repeats are kept.  NULL or text of any other form gives an
    empty list, never NULL.
    """
    text = _col(c)
    ids = F.transform(F.regexp_extract_all(text, F.lit(r"-?[0-9]+"), 0),
                      lambda x: x.try_cast("bigint"))
    return F.when(is_id_list(text), ids).otherwise(F.array().cast("array<bigint>"))


def split_raw_tokens(c: str | Column, sep: str = ", ") -> Column:
    """Split unparsed list text on a literal separator (NULL stays NULL)."""
    return F.split(_col(c), _regex_quote(sep))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def delete_chars(c: str | Column, chars: str) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def terms(c: str | Column) -> Column:
    """Lower-cased content terms of a text, in order, as an array."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM), 0)
