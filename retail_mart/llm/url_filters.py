"""Allow or block web pages by their address alone.

Rules for hosts and paths decide first. A page that no rule fits is judged by a
weighted vocabulary: an Aho-Corasick automaton finds all its terms in one pass
over the address, however many terms there are. A term counts only where it
stands as a word of its own, so ``win`` is not found in ``windows``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.session import ship_package

# (verdict, host and path). A rule also holds for all subdomains of its host.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# One of these words rejects an address.
STRICT_TERMS = (
    "adult", "bestiality", "blowjob", "camgirl", "camgirls", "casino", "casinos", "cialis", "erotic", "erotica", "escort", "escorts",
    "fetish", "gore", "hardcore", "hentai", "hookup", "incest", "levitra", "milf", "nsfw", "nude", "nudes", "onlyfans", "payday-loan",
    "payday-loans", "porn", "porno", "pornography", "sexcam", "sexcams", "viagra", "warez", "xxx",
)
# Of these, several different ones do.
SOFT_TERMS = (
    "ads", "adserver", "affiliate", "bet", "bets", "betting", "bingo", "bonus", "buy", "cheap", "click", "clicks", "coupon", "coupons",
    "crack", "cracked", "dating", "deal", "deals", "discount", "download", "downloads", "drugs", "farm", "free", "girls", "hot", "jackpot",
    "keygen", "loan", "loans", "lottery", "pharmacy", "pills", "poker", "popup", "promo", "replica", "sex", "sexy", "singles", "slots",
    "spam", "torrent", "torrents", "track", "tracker", "tracking", "win", "winner",
)
SOFT_LIMIT = 2  # different soft terms that reject an address

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class Rules:
    """Host and path rules, looked up by the url's host and each domain above it."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host[host.translate(LOWER)].append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict; of equally long ones the one with the longer host."""
        best = None
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best


class Vocabulary:
    """Strict and soft terms behind one automaton."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for weight, terms in ((0, soft), (1, strict)):
            for term in terms:
                self.automaton.add_word(term, (term, weight))
        self.automaton.make_automaton()

    def count(self, text: str) -> tuple[int, int]:
        """Different strict and soft terms that stand in ``text`` as words:
        neither a letter nor a digit touches them."""
        text = text.translate(LOWER)
        found: tuple[set[str], set[str]] = (set(), set())
        for end, (term, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start = end + 1 - len(term)
            if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
                found[weight].add(term)
        return len(found[1]), len(found[0])


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, strict: Iterable[str] = STRICT_TERMS,
                soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting one,
    else null), ``verdict`` (``allow`` or ``block``), and how many different
    ``strict_terms`` and ``soft_terms`` the whole address holds. A null url, or one without
    ``://``, has an empty host and path, so no rule fits it; its text is still searched for terms.
    Repeated pages each give a row, and other columns are ignored. Nothing is
    shuffled. Rules and terms are sent to every task, so they should fit in its memory.
    """
    rules, strict, soft = list(rules), list(strict), list(soft)
    schema = "host string, path string, rule string, verdict string, strict_terms int, soft_terms int"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, words = Rules(rules), Vocabulary(strict, soft)
        for batch in batches:
            rows = []
            for raw in batch.column("url").to_pylist():
                url = (raw or b"").decode("utf-8", "replace")
                host, path = split_address(url)
                n_strict, n_soft = words.count(url)
                rule, verdict = lookup.find(host, path) or (None, "block" if n_strict or n_soft >= soft_limit else "allow")
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *map(pa.array, columns, kinds)],
                                             names=["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    ship_package(pages.sparkSession)
    kept = pages.select("page_id", F.col("url").cast("string").cast("binary").alias("url"))
    return kept.mapInArrow(judge, f"page_id {kept.schema['page_id'].dataType.simpleString()}, {schema}")


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every page of the ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
