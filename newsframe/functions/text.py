"""Column builders for text normalisation.

All patterns spell the character classes out so that Spark's Java regex engine
treats non-ASCII text the way a Unicode-aware tokenizer does:

* a word character is a Unicode letter, a Unicode number or ``_``;
* white space is the Unicode white-space set (tab to carriage return, the
  information separators, NEL and every space/line/paragraph separator);
* a digit is a Unicode decimal digit.

Every builder returns a :class:`~pyspark.sql.Column` and stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes (Java regex syntax).
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"
SPACE_SET = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
SPACE = f"[{SPACE_SET}]"
NOT_SPACE = f"[^{SPACE_SET}]"

URL_TOKEN = "[URL]"
SOURCE_TOKEN = "[SOURCE]"

# Links: a scheme or "www." prefix plus the following run of non-space text.
URL_PATTERN = rf"(?i)(?:https?://{NOT_SPACE}+|www\.{NOT_SPACE}+)"
# Characters removed by punctuation stripping: neither word, space, "!" nor "?".
PUNCT_KEEP_MARKS = rf"[^\p{{L}}\p{{N}}_{SPACE_SET}!?]"
PUNCT_ALL = rf"[^\p{{L}}\p{{N}}_{SPACE_SET}]"
DIGITS = r"\p{Nd}+"

# News-agency names masked by the source ablation, as whole words.
SOURCE_MARKERS = (
    "reuters",
    "thomson reuters",
    "reuters staff",
    "ap",
    "associated press",
    "afp",
    "agence france presse",
    "agence france-presse",
)


def strip_ws(col: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(col, f"^{SPACE}+|{SPACE}+$", "")


def squash_whitespace(col: Column) -> Column:
    """Collapse white-space runs to one space and strip both ends."""
    return F.trim(F.regexp_replace(col, f"{SPACE}+", " "))


def mask_urls(col: Column, token: str = URL_TOKEN) -> Column:
    """Replace each link (case ignored) and its non-space tail by ``token``."""
    return F.regexp_replace(col, URL_PATTERN, _replacement(token))


def strip_punctuation(col: Column, keep_marks: bool = True) -> Column:
    """Turn each non-word, non-space character into a space.

    ``!`` and ``?`` survive when ``keep_marks`` is true; ``_`` always does.
    """
    return F.regexp_replace(col, PUNCT_KEEP_MARKS if keep_marks else PUNCT_ALL, " ")


def strip_digits(col: Column) -> Column:
    """Turn each run of decimal digits into a space."""
    return F.regexp_replace(col, DIGITS, " ")


def source_pattern(markers: tuple[str, ...] = SOURCE_MARKERS) -> str:
    """Whole-word, case-insensitive alternation, longest marker first."""
    ordered = sorted(markers, key=len, reverse=True)
    alternation = "|".join(re.escape(m).replace("\\ ", " ") for m in ordered)
    return rf"(?i)(?<!{WORD})(?:{alternation})(?!{WORD})"


def mask_sources(col: Column, token: str = SOURCE_TOKEN,
                 markers: tuple[str, ...] = SOURCE_MARKERS) -> Column:
    """Replace agency names by ``token``, then squash white space."""
    text = F.coalesce(col, F.lit(""))
    return squash_whitespace(F.regexp_replace(text, source_pattern(markers), _replacement(token)))


def clean_text(col: Column) -> Column:
    """Bag-of-words normalisation of one text column; null gives ``""``.

    In order: lower case, links to ``[URL]``, punctuation (except ``!`` and
    ``?``) to spaces, digit runs to spaces, white space squashed and stripped.
    Links therefore end as the bare word ``URL``.
    """
    text = F.lower(F.coalesce(col, F.lit("")))
    text = mask_urls(text)
    text = strip_punctuation(text)
    text = strip_digits(text)
    return squash_whitespace(text)


def drop_stopwords(cleaned: Column, stopwords: list[str]) -> Column:
    """Drop tokens equal to a stopword from an already cleaned string.

    Cleaned text has single spaces between tokens, so a stopword token is a
    whole space-delimited run equal to a listed word (case-sensitive; ``what?``
    is not ``what``).  One regular expression removes each such token with the
    space before it; order and repeats of the remaining tokens are kept.
    """
    words = sorted(set(w for w in stopwords if w), key=lambda w: (-len(w), w))
    if not words:
        return cleaned
    alternation = "|".join(re.escape(w) for w in words)
    removed = F.regexp_replace(cleaned, f"(?:^| )(?:{alternation})(?= |$)", "")
    return F.regexp_replace(removed, "^ ", "")


def style_text(col: Column, mask: Column | bool = False) -> Column:
    """Text for writing-style features: links masked, case and punctuation kept.

    With ``mask`` true, agency names are then masked as in :func:`mask_sources`.
    """
    text = mask_urls(F.coalesce(col, F.lit("")))
    if isinstance(mask, bool):
        return mask_sources(text) if mask else text
    return F.when(mask, mask_sources(text)).otherwise(text)


def text_fields(title: Column, text: Column) -> dict[str, Column]:
    """Null-safe title, body and combined text columns."""
    title_text = F.coalesce(title, F.lit(""))
    body_text = F.coalesce(text, F.lit(""))
    full_text = strip_ws(F.concat(strip_ws(title_text), F.lit(" "), strip_ws(body_text)))
    return {"title_text": title_text, "body_text": body_text, "full_text": full_text}


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters; null gives 0."""
    return F.coalesce(F.regexp_count(col, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long")


def truncate_text(text: Column, max_chars: int = 3000) -> Column:
    """The first ``max_chars`` characters of the text without outer white space; null gives empty."""
    return F.substring(strip_ws(F.coalesce(text, F.lit(""))), 1, max_chars)


def transformer_text(title: Column, text: Column, max_chars: int = 3000,
                     lead_chars: int = 2000) -> Column:
    """Capped classifier input that keeps the start of the article.

    ``title + " " + text`` stripped; when longer than ``max_chars`` the body is
    replaced by up to ``lead_chars`` characters of its first paragraph (text
    before the first blank line), then everything is cut to ``max_chars``.
    """
    t = F.coalesce(title, F.lit(""))
    b = F.coalesce(text, F.lit(""))
    full = strip_ws(F.concat(t, F.lit(" "), b))
    first_par = F.substring_index(b, "\n\n", 1)
    lead = strip_ws(F.concat(t, F.lit(" "), F.substring(first_par, 1, lead_chars)))
    chosen = F.when(F.length(full) > max_chars, lead).otherwise(full)
    return F.substring(chosen, 1, max_chars)


def _replacement(token: str) -> str:
    """Escape a literal replacement for Java's ``replaceAll``."""
    return token.replace("\\", "\\\\").replace("$", "\\$")
