"""Whole-word keyword matching, phrase masking and boolean search predicates.

A keyword list compiles to one literal alternation, so Spark compiles each
regex once per task and every row is tested in a single pass. The word
boundary is spelled out as ASCII classes: a keyword matches where the
characters just before and after it, if any, are not ASCII letters, digits
or underscore (Java's ``\\b`` would also treat accented letters as word
characters, which would miss 'éSteel').
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "A-Za-z0-9_"


def clean_keywords(keywords: Iterable[str | None]) -> list[str]:
    """Trimmed, non-empty keywords, repeats (ignoring case) removed, first spelling kept."""
    seen: set[str] = set()
    out: list[str] = []
    for k in keywords:
        if k is None:
            continue
        k = k.strip()
        if k and k.lower() not in seen:
            seen.add(k.lower())
            out.append(k)
    return out


def _literal(text: str) -> str:
    """Escape regex metacharacters; a backslash before a non-letter is a literal in Java."""
    return re.escape(text)


def keyword_pattern(keywords: Iterable[str | None]) -> str:
    """Case-insensitive whole-word alternation of literal keywords."""
    words = clean_keywords(keywords)
    if not words:
        raise ValueError("keyword list is empty")
    alternation = "|".join(_literal(w) for w in words)
    return f"(?<![{_WORD}])(?iu:{alternation})(?![{_WORD}])"


def matches_keywords(text: Column, keywords: Iterable[str | None]) -> Column:
    """True when text holds any keyword as a whole word; NULL text gives NULL (no match)."""
    return text.rlike(keyword_pattern(keywords))


def code_gate(code: Column, codes: Sequence[str] | None) -> Column | None:
    """Exact issue-code membership, or None when the code list is empty (no gate)."""
    codes = [c for c in (codes or []) if c is not None]
    if not codes:
        return None
    return code.isin(codes)


def mask_patterns(text: Column, patterns: Sequence[str] | None) -> Column:
    """Replace every match of each pattern (in list order, ignoring case) by one space."""
    for p in patterns or []:
        if p is None or p == "":
            continue
        text = F.regexp_replace(text, "(?iu)" + p, " ")
    return text


# Boolean search: callers build a predicate from these and combine with & | ~.

def term(word: str, text: Column | str = "description") -> Column:
    """A whole-word term; NULL text is treated as empty, so it never matches."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col, F.lit("")).rlike(keyword_pattern([word]))


def phrase(words: str, text: Column | str = "description") -> Column:
    """A whole-word phrase; one space in the phrase matches exactly one space."""
    return term(words, text)


def code(value: str, column: Column | str = "general_issue_code") -> Column:
    """Exact issue-code equality; a NULL code is no match (never NULL)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col == F.lit(value), F.lit(False))
