"""Quality rules as a short-circuit cascade.

All rules must hold for a document to stay, so their order changes only the
cost. Each rule's time and rejection rate are measured on a sample, and the
rules run by rejections per second: most documents that go leave at a cheap
rule, and the dear rules see only what is left.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from retail_mart.llm.tasks import as_bytes, map_texts, read_documents

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 400


class Text(NamedTuple):
    """A text and what the cheap counts say of it."""

    raw: bytes
    words: list[bytes]
    chars: int
    symbols: int
    dup_lines: int
    repeats: int


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that stands twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    total = end = 0
    for i, w in enumerate(windows):
        if w in often:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def describe(raw: bytes) -> Text:
    words = raw.split()  # splits at exactly the ASCII white space of SPACES
    lines = [x for x in raw.split(b"\n") if x.strip()]
    bare = raw.translate(None, SPACES)
    return Text(raw, words, len(bare.decode("utf-8", "replace")), len(raw) - len(raw.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(words))


def base_fails(x: Text) -> bool:
    """Under 50 words, or more than half of the words in repeated windows."""
    return len(x.words) < 50 or 100 * x.repeats > 50 * len(x.words)


# What a rejected document shows. The limits leave room around running prose in any script.
RULES: dict[str, Callable[[Text], bool]] = {
    "many_symbols": lambda x: x.symbols > 0.2 * len(x.words),
    "short_words": lambda x: x.chars < 2 * len(x.words),
    "repeated_lines": lambda x: 2 * x.dup_lines > x.raw.count(b"\n") + 1,
    "one_word_dominates": lambda x: max(Counter(x.words).values()) > 0.3 * len(x.words),
    "few_different_words": lambda x: len(set(x.words)) < min(0.05 * len(x.words), 100),
    "shouting": lambda x: sum(map(bytes.isupper, x.words)) > 0.6 * len(x.words),
    "few_letters": lambda x: sum([w.translate(None, b"0123456789.,:;!?()[]{}-+=/\\\"'_~^@`" + SYMBOLS) != b"" for w in x.words]) < 0.6 * len(x.words),
}


def order_rules(texts: list[bytes]) -> list[str]:
    """Rule names by rejections per second over a sample, best first."""
    sample = [x for x in map(describe, texts) if not base_fails(x)]
    worth = {}
    for name, rejects in RULES.items():
        start = time.perf_counter()
        gone = sum(map(rejects, sample))
        worth[name] = (gone + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(RULES, key=lambda name: -worth[name])


def apply_quality_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict per document: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``.

    ``sample_rows`` documents set the order of the rules, never their result.
    A null or empty text has no words and is not kept. Other columns are
    ignored; repeated rows each get their own verdict.
    """
    sample = docs.select("text").limit(sample_rows).toArrow()["text"].combine_chunks()
    order = order_rules(as_bytes(sample))

    def measure(texts: list[bytes]) -> dict[str, list]:
        rules = [RULES[name] for name in order]
        rows = []
        for x in map(describe, texts):
            failed = base_fails(x)
            rows.append((len(x.words), x.chars, x.symbols, x.dup_lines, x.repeats, failed,
                         not failed and not any(rejects(x) for rejects in rules)))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
        return dict(zip(names, map(list, zip(*rows))))

    return map_texts(docs, measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                    "n_repeat_words long, base_failed boolean, kept boolean")


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return apply_quality_rules(read_documents(spark, folder))
