"""URL screening with pattern rules that are looked up by one literal token.

A rule is a short pattern: ``*`` stands for any characters, and a leading
``||`` ties it to the start of the host or of one of its parent domains
(``||example.com/en/``). Each rule is filed under the literal token that
fewest URLs contain. A URL fetches the rules filed under its own tokens, and
only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_TOKEN = re.compile(r"[a-z0-9]+")
_URL_TOKENS = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A pattern over ``host + path`` with the verdict ``allow`` or ``block``."""

    pattern: str
    verdict: str

    @property
    def name(self) -> str:
        return self.pattern.removeprefix("||")

    def regex(self) -> re.Pattern:
        body = ".*".join(re.escape(piece) for piece in self.name.split("*"))
        start = r"(?:[^/]*\.)?" if self.pattern.startswith("||") else ""
        return re.compile(start + body, re.DOTALL)

    def tokens(self) -> list[str]:
        """Literal tokens that every matching URL contains as whole tokens."""
        text = self.name.translate(_ASCII_LOWER)
        found = []
        for m in _TOKEN.finditer(text):
            starts = m.start() > 0 and text[m.start() - 1] != "*" or m.start() == 0 and self.pattern != self.name
            if starts and m.end() < len(text) and text[m.end()] != "*":
                found.append(m.group())
        return found


#: Screens for addresses that rarely hold prose worth training on.
SCREENING_RULES = (
    UrlRule("||adult-*", "block"),
    UrlRule("||casino-*", "block"),
    UrlRule("*.adult.*", "block"),
    UrlRule("*.casino.*", "block"),
    UrlRule("*/cart/*", "block"),
    UrlRule("*/checkout/*", "block"),
    UrlRule("*/login/*", "block"),
    UrlRule("*/search/*", "block"),
    UrlRule("*/wp-admin/*", "block"),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class RuleIndex:
    """Rules filed under their rarest token; rules without one are always tried."""

    def __init__(self, rules: Iterable[UrlRule], token_counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = {}
        self.always: list[tuple[re.Pattern, UrlRule]] = []
        for rule in rules:
            tokens = rule.tokens()
            entry = (rule.regex(), rule)
            if tokens:
                rarest = min(tokens, key=lambda t: (token_counts.get(t, 0), -len(t), t))
                self.by_token.setdefault(rarest, []).append(entry)
            else:
                self.always.append(entry)

    def best(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones ``block`` wins, then the name."""
        subject = host + path
        if not subject:
            return None
        fits = [rule for regex, rule in self.always if regex.match(subject)]
        for token in set(_TOKEN.findall(subject.translate(_ASCII_LOWER))) & self.by_token.keys():
            fits += [rule for regex, rule in self.by_token[token] if regex.match(subject)]
        return max(fits, key=lambda r: (len(r.name), r.verdict == "block", r.name), default=None)


def judge_urls(
    pages: DataFrame,
    site_rules: Iterable[UrlRule],
    screening_rules: Iterable[UrlRule] = SCREENING_RULES,
    url: str = "url",
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``screen`` and ``verdict`` to every row.

    ``rule`` is the longest of ``site_rules`` that fits, and its verdict holds.
    Where none fits, ``rule`` is null and the longest fitting screening rule
    (``screen``) decides; with neither, the page is allowed. A null URL or one
    without ``://`` fits no rule. Columns of these names in ``pages`` are
    replaced. The rules travel to the tasks, so they must fit in memory.
    """
    site, screening = tuple(site_rules), tuple(screening_rules)
    vocabulary = sorted({t for r in site + screening for t in r.tokens()})
    # At most one row per token of the rules comes back.
    counted = (
        pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.col(url)), F.lit(_URL_TOKENS), 0))).alias("token"))
        .where(F.col("token").isin(vocabulary))
        .groupBy("token")
        .count()
    )
    counts = {row["token"]: row["count"] for row in counted.collect()}

    @F.pandas_udf("host string, path string, rule string, screen string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sites, screens = RuleIndex(site, counts), RuleIndex(screening, counts)
        for urls in batches:
            out = []
            for text in urls:
                host, path = host_and_path(text)
                rule = sites.best(host, path)
                screen = None if rule else screens.best(host, path)
                decided = rule or screen
                out.append(
                    (host, path, rule and rule.name, screen and screen.name, decided.verdict if decided else "allow")
                )
            yield pd.DataFrame(out, columns=["host", "path", "rule", "screen", "verdict"])

    added = ["host", "path", "rule", "screen", "verdict"]
    kept = [F.col(c) for c in pages.columns if c not in added]
    return pages.withColumn("_judged", judged(F.col(url))).select(*kept, *[F.col(f"_judged.{c}").alias(c) for c in added])
