"""Column expressions that clean and tokenize post text.

Every function here maps Columns to Columns with Spark's built-in functions,
so cleaning stays inside whole-stage code generation (array lambdas excepted)
and never leaves the JVM. The steps, in the order ``clean_text`` applies them:

1. ``strip_urls``: delete each ``http://`` / ``https://`` run of non-white-space
   characters plus at most one following white-space character (lower-case
   schemes only).
2. ``strip_punctuation``: delete the 32 ASCII punctuation characters, leaving
   no space, so ``wild-fire`` becomes ``wildfire``.
3. ``expand_contractions``: seven ordered, case-sensitive substring rewrites
   that ignore word boundaries (``Illinois`` becomes ``i willinois``).
4. ``tokenize_words``: lower-case and cut into maximal runs of ASCII letters,
   digits and underscore.
5. ``remove_stop_words``: drop the default English stop words, keeping order
   and repeats.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return, which is what Java's ``\\s`` matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.stopwords import ENGLISH_STOP_WORDS

# A link: lower-case scheme, one or more non-white-space characters, and at
# most one white-space character after it (Java regex; \s is ASCII white space).
URL_PATTERN = r"https?://\S+\s?"

# Java's \p{Punct}: the 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCT_PATTERN = r"\p{Punct}"

# The contraction rewrites, applied in this order to every occurrence,
# case-sensitive and without regard to word boundaries.
CONTRACTIONS = (
    ("Im", "i am"),
    ("Whats", "what is"),
    ("whats", "what is"),
    ("Ill", "i will"),
    ("theres", "there is"),
    ("Theres", "there is"),
    ("cant", "can not"),
)

# A word token: a maximal run of ASCII letters, digits and underscore.
WORD_PATTERN = r"[a-z0-9_]+"

# One white-space character, as the display tokenizer splits on.
WHITESPACE_PATTERN = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Delete web links; null stays null."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def strip_punctuation(text: Column | str) -> Column:
    """Delete ASCII punctuation without inserting spaces; null stays null."""
    return F.regexp_replace(_col(text), PUNCT_PATTERN, "")


def expand_contractions(
    text: Column | str, rules: Sequence[tuple[str, str]] = CONTRACTIONS
) -> Column:
    """Apply the ordered substring rewrites, each to the previous one's output."""
    out = _col(text)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def clean_text(text: Column | str) -> Column:
    """Links, punctuation and contractions removed; null text is treated as empty."""
    return expand_contractions(strip_punctuation(strip_urls(F.coalesce(_col(text), F.lit("")))))


def tokenize_words(new_text: Column | str) -> Column:
    """Lower-case and cut into ASCII word tokens; no token is empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(new_text), F.lit(""))), F.lit(WORD_PATTERN), 0)


def tokenize_whitespace(new_text: Column | str) -> Column:
    """Lower-case and split at each single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped, the way
    Java's ``String.split`` behaves: ``' A  b '`` gives ``['', 'a', '', 'b']``,
    two spaces give ``[]`` and the empty text gives ``['']``.
    """
    low = F.lower(F.coalesce(_col(new_text), F.lit("")))
    trimmed = F.regexp_replace(low, r"\s+\z", "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_PATTERN, -1))
    )


def remove_stop_words(words: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats are kept."""
    stop = sorted({w.lower() for w in stop_words})
    return F.filter(_col(words), lambda w: ~F.lower(w).isin(stop))


def join_words(words: Column | str) -> Column:
    """A word list written as one string, words joined by single spaces."""
    return F.array_join(_col(words), " ")


def _duck_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# DuckDB spellings of the same steps, used by the SQL that checks the queries.
# RE2 has no \p{Punct} and its \s lacks the vertical tab, so both are spelled out.
DUCKDB_WS = r"[\t\n\v\f\r ]"
DUCKDB_NOT_WS = r"[^\t\n\v\f\r ]"


def duckdb_clean_text(expr: str) -> str:
    """DuckDB SQL for ``clean_text`` applied to the SQL expression ``expr``."""
    out = f"regexp_replace(coalesce({expr}, ''), 'https?://{DUCKDB_NOT_WS}+{DUCKDB_WS}?', '', 'g')"
    out = f"regexp_replace({out}, '[[:punct:]]', '', 'g')"
    for old, new in CONTRACTIONS:
        out = f"replace({out}, {_duck_str(old)}, {_duck_str(new)})"
    return out


def duckdb_tokenize_words(expr: str) -> str:
    return f"regexp_extract_all(lower({expr}), '{WORD_PATTERN}')"


def duckdb_stop_words_list() -> str:
    return "[" + ", ".join(_duck_str(w) for w in ENGLISH_STOP_WORDS) + "]"


def duckdb_remove_stop_words(expr: str) -> str:
    return f"list_filter({expr}, lambda w: NOT list_contains({duckdb_stop_words_list()}, lower(w)))"
