"""URL filters: glob rules packed into bit masks, all simulated at once over each URL.

Each character of each rule owns a bit. Reading a character moves every bit on where the rule
expects that character (Shift-And), and bits before a ``*`` also stay where they are. A NumPy
column of words holds the state of many URLs, so the number of rules only adds words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import lower_ascii

#: Stands between host and path; no UTF-8 text holds this byte.
_BOUNDARY = 0xFF
_STAR = -1


@dataclass(frozen=True)
class UrlRule:
    """``host/path``: fits the host and its subdomains when the path starts so; ``*`` stands for any text."""

    verdict: str
    text: str

    def symbols(self) -> list[int]:
        """The rule over ``.host``, boundary, ``path`` as bytes, with ``_STAR`` for any text."""
        host, slash, path = self.text.partition("/")
        part = lambda text: [_STAR if b == ord("*") else b for b in text.encode()]
        return [_STAR, ord("."), *part(host), _BOUNDARY, *part(slash + path), _STAR]


#: Site rules: the longest one that fits a URL decides.
SITE_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)
#: Hosts and paths of advertising, gambling and spam, for URLs that no site rule fits.
BLOCKED_PATTERNS = tuple(UrlRule("block", text) for text in (
    "*casino*", "*-bets.*", "*poker*", "*-pills.*", "*viagra*", "*spam*", "ads.*", "ads-*", "*adserver*",
    "*porn*", "*/wp-login", "*/cgi-bin/",
))


class GlobAutomaton:
    """All rules as one automaton whose states are the bits of ``width`` 64-bit words."""

    def __init__(self, patterns: list[list[int]]):
        size = sum(1 + sum(s != _STAR for s in p) for p in patterns)
        self.width = -(-size // 64)
        bits = np.zeros((258, self.width * 64), np.uint8)  # one row per byte, then: stays, start
        self.last, at = [], 0
        for pattern in patterns:
            bits[257, at] = 1
            for symbol in pattern:
                if symbol == _STAR:
                    bits[256, at] = 1
                else:
                    at += 1
                    bits[symbol, at] = 1
            self.last.append(at)
            at += 1
        packed = np.packbits(bits, axis=1, bitorder="little").view("<u8").astype(np.uint64)
        self.expects, self.stays, self.start = packed[:256], packed[256], packed[257]

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text: which patterns fit it as a whole."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        left = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(left):  # the n texts that have a character here
            held = state[:n]
            moved = held << np.uint64(1)
            moved[:, 1:] |= held[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.expects[data[starts[:n] + at]]) | (held & self.stays)
        last = np.array(self.last, np.int64)
        found = np.empty((len(texts), len(last)), bool)
        found[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, site_rules: tuple[UrlRule, ...] = SITE_RULES,
               blocked: tuple[UrlRule, ...] = BLOCKED_PATTERNS) -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url): host, path, rule, verdict and ``pattern``.

    The host stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; the
    path goes on to ``?`` or ``#``. Both are empty for null and for a text without ``://``. ``rule`` is
    the longest site rule that fits, the first of several equally long ones. Where none does, a URL is
    blocked if one of the ``blocked`` patterns fits, named in ``pattern``, and allowed otherwise.
    """
    rules = sorted(site_rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([r.symbols() for r in (*rules, *blocked)])
    split = r"(?s)://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract("url", split, group), F.lit(""))
    parts = pages.select("page_id", lower_ascii(part(1)).alias("host"), part(2).alias("path"))

    def first(found: np.ndarray, of: list[UrlRule], name: str) -> list[str | None]:
        at = found.argmax(axis=1) if len(of) else np.zeros(len(found), int)
        return [getattr(of[i], name) if any_ else None for i, any_ in zip(at, found.any(axis=1))]

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = automaton.matches([b"." + h.encode() + bytes([_BOUNDARY]) + p.encode() for h, p in zip(host, path)])
        site, other = found[:, :len(rules)], found[:, len(rules):]
        pattern = first(other, list(blocked), "text")
        verdict = [v or ("block" if p else "allow") for v, p in zip(first(site, rules, "verdict"), pattern)]
        rule = first(site, rules, "text")
        return pd.DataFrame({"rule": rule, "verdict": verdict,
                             "pattern": [None if r else p for r, p in zip(rule, pattern)]})

    return parts.select("*", judged("host", "path").alias("found")).select("page_id", "host", "path", "found.*")
