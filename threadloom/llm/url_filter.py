"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

All patterns are packed into one bit vector of several 64-bit words. A bit is a state:
so much of its pattern has been read. For each byte of a URL the whole vector shifts by
one and is masked with the states that this byte may enter; wildcards are states that
may also stay. One pass over a URL thus follows every pattern at once, and a batch of
URLs moves through the automaton side by side.

In a pattern ``*`` stands for any run without a slash, ``**`` for any run. Patterns see
``.host/path``: the leading dot lets ``*.example.com/**`` fit a host and its subdomains.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import read


class SiteRule(NamedTuple):
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

# Hosts with these words in a label are blocked where no site rule speaks.
BLOCKED_PATTERNS = (
    "*ads-*", "*adult*", "*bets*", "*casino*", "*pills*", "*spam*", "*tracker*", "*xxx*",
    "*ads-*/**", "*adult*/**", "*bets*/**", "*casino*/**", "*pills*/**", "*spam*/**", "*tracker*/**", "*xxx*/**",
)


class WildcardAutomaton:
    """Follows many wildcard patterns over many byte strings at once."""

    def __init__(self, patterns: Sequence[str]):
        enter, stay, starts, ends = [], [], [], []
        for pattern in patterns:
            states, loops, data, i = [None], [""], pattern.encode(), 0
            while i < len(data):
                if data[i] == ord("*"):
                    wide = data[i : i + 2] == b"**"
                    loops[-1] = "all" if wide or loops[-1] == "all" else "segment"
                    i += 1 + wide
                else:
                    states.append(data[i])
                    loops.append("")
                    i += 1
            starts.append(len(enter))
            enter += states
            stay += loops
            ends.append(len(enter) - 1)
        self.words = max(1, -(-len(enter) // 64))
        self.enter = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        for bit, (byte, loop) in enumerate(zip(enter, stay)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if byte is not None:
                self.enter[byte, word] |= mask
            if loop:
                self.stay[:, word] |= mask
            if loop == "segment":
                self.stay[ord("/"), word] &= ~mask
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.ends = np.array(ends, dtype=np.int64)

    def matches(self, strings: Sequence[bytes]) -> np.ndarray:
        """For each string and pattern, whether the pattern fits the whole string."""
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        ordered = lengths[order]
        data = np.frombuffer(b"".join(strings), dtype=np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(strings), 1))
        one, carry = np.uint64(1), np.uint64(63)
        # Longest first, so the strings that still have a byte at ``at`` are a prefix.
        alive = len(strings)
        for at in range(int(ordered[0]) if len(ordered) else 0):
            while ordered[alive - 1] <= at:
                alive -= 1
            byte, now = data[first[:alive] + at], state[:alive]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> carry
            state[:alive] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(strings), len(self.ends)), dtype=bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & one
        return found


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_PATTERNS
) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    The longest site rule that fits decides; the first of equally long ones. Where none
    fits, ``rule`` is null and the verdict is ``block`` if a blocked pattern fits, else
    ``allow``. A null URL or one without ``://`` has an empty host and path.
    """
    ranked = sorted(rules, key=lambda r: -len(str(r)))
    automaton = WildcardAutomaton([f"*.{r.host}{r.path}**" for r in ranked] + list(blocked))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("canonical").cast(pa.binary()).to_pylist()
            found = automaton.matches(seen)
            names, verdicts = [], []
            for row in found:
                site = row[: len(ranked)]
                rule = ranked[int(site.argmax())] if site.any() else None
                names.append(str(rule) if rule else None)
                verdicts.append(rule.verdict if rule else "block" if row[len(ranked) :].any() else "allow")
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("page_id", "host", "path")] + [pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )
    return rows.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read(spark, sf_dir, "pages"))
