"""Quality rules that clean documents line by line.

Every line with a word is held against rules on punctuation, navigation and
boilerplate. Lines that fail are removed; a document that loses too much of its
text that way is rejected as a whole, and so is one that fails the document
rules on length and repetition.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = b" \t\n\x0b\f\r"
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END = re.compile(r"[.!?:;…。！？؟।][\"'”’»)\]]*\s*$")
_BOILERPLATE = re.compile(
    r"cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript"
    r"|click here|sign up|log in|subscribe to|lorem ipsum",
    re.IGNORECASE,
)

VERDICT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are of a line's words, ``max_lost`` of the
    document's characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_share: float = 0.3
    max_separator_share: float = 0.25
    max_shout_share: float = 0.3
    short_line: int = 4
    boilerplate_line: int = 25
    max_lost: float = 0.4


def line_fails(line: str, rules: LineRules) -> bool:
    """Whether a line that has a word is navigation, boilerplate or junk."""
    raw = line.encode("utf-8", "replace")
    words = len(raw.split())
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    if symbols > rules.max_symbol_share * words:
        return True
    if raw.count(b" | ") + raw.count(" · ".encode()) + raw.count(" » ".encode()) > rules.max_separator_share * words:
        return True
    if raw.count(b"!!") > rules.max_shout_share * words:
        return True
    if words <= rules.short_line and not _SENTENCE_END.search(line):
        return True
    return words <= rules.boilerplate_line and _BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def judge(text: str | None, rules: LineRules) -> tuple:
    """The columns of ``VERDICT_TYPE`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, _SPACE))
    lines = text.split("\n")
    full = [line for line in lines if line.strip(" \t\x0b\f\r")]
    repeats = repeated_words(words)
    base_failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    failing = {line for line in set(full) if line_fails(line, rules)}
    lost = sum(len(line) for line in full if line in failing)
    kept = not base_failed and lost <= rules.max_lost * sum(map(len, full))
    clean = "\n".join(line for line in lines if line not in failing) if failing else text
    return (
        len(words),
        len(text) - spaces,
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(full) - len(set(full)),
        repeats,
        base_failed,
        kept,
        clean,
    )


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with the columns of ``VERDICT_TYPE`` added (columns of these
    names are replaced): counts over the whole text, ``base_failed`` for too few
    words or too much repetition, ``kept`` for documents that also keep enough
    text after cleaning, and ``clean_text``, the text without failing lines.

    Words are split at ASCII white space. NULL counts as empty text: no words,
    so it is rejected, and its ``clean_text`` is empty. Each row is judged by
    itself, so repeated rows get equal results and an empty table stays empty."""
    names = [part.split()[0] for part in VERDICT_TYPE.split(", ")]

    @F.pandas_udf(VERDICT_TYPE)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t, rules) for t in texts], columns=names)

    judged = docs.withColumn("_verdict", verdicts("text"))
    return judged.withColumns({n: F.col(f"_verdict.{n}") for n in names}).drop("_verdict")
