"""Review-text cleaning and tokenising as native column expressions.

Two token streams exist, as in the jobs they serve:

* the *cleaning* path of delivered reviews: delete everything but ASCII letters and
  white space, split into word tokens (splitting a few contractions the way common
  word tokenisers do), lower-case, drop cleaning stop words, join with spaces;
* the *feature* path of the training stage: lower-case, split at every single ASCII
  white-space character (empty tokens kept, trailing ones dropped), drop feature stop
  words.

Everything is a built-in expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words a word tokeniser splits into two tokens: the first three letters and the rest
# (cannot -> can not, gonna -> gon na, gotta -> got ta, wanna -> wan na,
# gimme -> gim me, lemme -> lem me).
SPLIT_CONTRACTIONS = ("cannot", "gonna", "gotta", "wanna", "gimme", "lemme")

# (?U): \s means Unicode white space (tab, newline, no-break space, ...).
_NON_LETTER = r"(?U)[^a-zA-Z\s]"
_UNICODE_SPACE_RUN = r"(?U)\s+"
# Without (?U) Java's \s is ASCII white space only: space, \t, \n, \x0B, \f, \r.
_ASCII_SPACE = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_letters(text: Column | str) -> Column:
    """Delete every character that is not a-z, A-Z or Unicode white space."""
    return F.regexp_replace(_col(text), _NON_LETTER, "")


def split_contractions(tokens: Column) -> Column:
    """Split each listed contraction into its two tokens, keeping letter case."""
    return F.flatten(F.transform(
        tokens,
        lambda t: F.when(F.lower(t).isin(*SPLIT_CONTRACTIONS),
                         F.array(t.substr(F.lit(1), F.lit(3)), t.substr(F.lit(4), F.length(t) - 3)))
        .otherwise(F.array(t))))


def word_tokens(stripped: Column | str) -> Column:
    """Word tokens of stripped text: runs of white space separate, no empty tokens."""
    parts = F.filter(F.split(_col(stripped), _UNICODE_SPACE_RUN), lambda t: t != "")
    return split_contractions(parts)


def without(tokens: Column, words: Iterable[str], lower_tokens: bool = False) -> Column:
    """Tokens not in ``words`` (order and repeats kept); ``words`` must be lower case."""
    stop = sorted(set(words))
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~(F.lower(t) if lower_tokens else t).isin(*stop))


def clean_text(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Cleaned review text: letters only, word tokens, lower case, stop words out, space-joined."""
    tokens = word_tokens(F.lower(strip_non_letters(text)))
    return F.array_join(without(tokens, stop_words), " ")


def feature_tokens(text: Column | str) -> Column:
    """Tokens of the feature stage: lower case, split at each ASCII white-space character.

    Leading and inner empty tokens stay, trailing ones go, and empty text gives [""];
    text made only of white space gives no token.
    """
    t = F.lower(_col(text))
    return (F.when(t.rlike(r"^\s+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(t, r"\s+\z", ""), _ASCII_SPACE, -1)))


def remove_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word ignoring case; everything else stays in order."""
    return without(tokens, [w.lower() for w in stop_words], lower_tokens=True)
