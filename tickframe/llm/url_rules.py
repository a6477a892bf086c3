"""URL filtering by wildcard rules, all simulated at once.

The characters of all rules lie side by side in one long bit vector, cut into
64-bit words. Reading a character moves every rule one step: shift, mask by the
character, and keep the positions that a wildcard holds. Whole batches of URLs
advance together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host with the start of a path (``example.org/en/``); it
    fits that host and its subdomains. ``verdict`` is ``allow`` or ``block``."""

    site: str
    verdict: str

    @property
    def pattern(self) -> str:
        return f"*.{self.site}**"


class WildcardAutomaton:
    """Patterns over whole strings: ``*`` stands for any run without ``/``,
    ``**`` for any run, everything else for itself."""

    def __init__(self, patterns: list[str]):
        positions, holds, self.starts, ends = [], {}, [], []
        for pattern in patterns:
            self.starts.append(len(positions))
            positions.append(None)
            rest = pattern
            while rest:
                if rest[0] == "*":
                    wide = rest.startswith("**")
                    at = len(positions) - 1
                    holds[at] = holds.get(at, False) or wide
                    rest = rest[2 if wide else 1 :]
                else:
                    positions.append(rest[0])
                    rest = rest[1:]
            ends.append(len(positions) - 1)
        self.ends = np.array(ends, np.int64)
        self.alphabet = np.array(sorted({ord(c) for c in positions if c} | {ord("/")}), np.uint32)
        size = len(positions) // 64 + 1
        # One row of masks per character of the rules, the last for all others.
        self.steps = np.zeros((len(self.alphabet) + 1, size), np.uint64)
        self.stays = np.zeros_like(self.steps)
        self.first = np.zeros(size, np.uint64)
        for at in self.starts:
            self.first[at // 64] |= np.uint64(1 << at % 64)
        for at, character in enumerate(positions):
            bit = np.uint64(1 << at % 64)
            if character:
                self.steps[np.searchsorted(self.alphabet, ord(character)), at // 64] |= bit
            if at in holds:
                self.stays[:, at // 64] |= bit
                if not holds[at]:
                    self.stays[np.searchsorted(self.alphabet, ord("/")), at // 64] &= ~bit

    def match(self, texts: list[str]) -> np.ndarray:
        """A row per text and a column per pattern: whether it fits."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.searchsorted(self.alphabet, letters)
        place[place == len(self.alphabet)] = 0
        classes = np.where(self.alphabet[place] == letters, place, len(self.alphabet))
        offsets, live = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state = np.repeat(self.first[None], len(texts), 0)
        running = len(texts)
        for step in range(int(live[0]) if len(texts) else 0):
            running = int(np.searchsorted(-live[:running], -step, "left"))
            now, letter = state[:running], classes[offsets[:running] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = moved & self.steps[letter] | now & self.stays[letter]
        fits = np.zeros((len(texts), len(self.ends)), bool)
        fits[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return fits


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by the longest rule that fits.

    Returns page_id, host, path, rule (NULL if none fits) and verdict, which is
    ``otherwise`` where no rule fits: also for NULL urls and those without
    ``://``. Of two rules for the same site, ``block`` wins. Other columns are
    not read, and repeated rows are judged alike.
    """
    ranked = sorted(rules, key=lambda r: (len(r.site), r.verdict == "block"))
    automaton = WildcardAutomaton([r.pattern for r in ranked])

    @pandas_udf("int")
    def longest(canonical: pd.Series) -> pd.Series:
        found = np.full(len(canonical), -1, np.int32)
        fits = automaton.match(canonical.tolist())
        for number in range(fits.shape[1]):
            found[fits[:, number]] = number
        return pd.Series(found)

    found = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = found.withColumn("number", longest(F.concat(F.lit("."), "host", "path")))
    known = F.array(*(F.struct(F.lit(r.site).alias("site"), F.lit(r.verdict).alias("verdict")) for r in ranked)) if ranked else F.lit(None).cast("array<struct<site:string,verdict:string>>")
    rule = F.get(known, F.col("number"))
    return found.select("page_id", "host", "path", rule["site"].alias("rule"), F.coalesce(rule["verdict"], F.lit(otherwise)).alias("verdict"))
