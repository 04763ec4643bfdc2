r"""Secret scan with learned credential formats.

Three patterns find secrets of known kinds.  The values they find are labelled credentials:
for each kind a bounded sample of them forms a prefix tree, whose states are merged where
their statistics are compatible (the ALERGIA method).  The result is a probabilistic
automaton of that credential format.  Every other long token of the corpus is scored by
these automata and by one learned from ordinary long words; a token that a credential
format explains better is reported too, as kind ``format``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.llm.storage import checkpointed, corpus_table

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
KEY_WORD = re.compile(r"(?i:passw|secret|token|api_?key)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Characters a candidate can have, and its end.
SYMBOLS = 68
KINDS = ("assign", "access", "hex")
FOUND = ("kinds array<string>, starts array<int>, ends array<int>, texts array<string>, "
         "other_starts array<int>, other_ends array<int>, others array<string>")


def base_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, credential) of every secret of a known kind, in order."""
    found = []
    if KEY_WORD.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def _scan(text: str | None) -> tuple[list, ...]:
    text = text or ""
    base = base_secrets(text)
    # A candidate overlaps a known secret if one that starts before its end reaches beyond its start.
    begins, reached = [s for s, *_ in base], [0, *accumulate((e for _, _, e, _ in base), max)]
    others = [m for m in CANDIDATE.finditer(text) if reached[bisect_left(begins, m.end())] <= m.start()]
    return ([KINDS[k] for _, k, _, _ in base], [s for s, *_ in base], [e for _, _, e, _ in base], [t for *_, t in base],
            [m.start() for m in others], [m.end() for m in others], [m[0] for m in others])


def _scan_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_scan(t) for t in texts], columns=[c.split()[0] for c in FOUND.split(", ")])


@dataclass
class State:
    """A state of a prefix tree or automaton: visits, ends, and counted moves by character."""

    visits: int = 0
    ends: int = 0
    counts: dict[str, int] = field(default_factory=lambda: defaultdict(int))
    to: dict[str, int] = field(default_factory=dict)


def prefix_tree(words: list[str]) -> list[State]:
    tree = [State()]
    for word in words:
        at = 0
        tree[0].visits += 1
        for c in word:
            if c not in tree[at].to:
                tree[at].to[c] = len(tree)
                tree.append(State())
            tree[at].counts[c] += 1
            at = tree[at].to[c]
            tree[at].visits += 1
        tree[at].ends += 1
    return tree


def learn_format(words: list[str], alpha: float = 0.05) -> list[State]:
    """A probabilistic automaton of ``words``: prefix tree states are merged, in order of
    depth, into the first kept state whose visible and following frequencies agree within
    the Hoeffding bound at level ``alpha``."""
    states = prefix_tree(words)
    spread = math.sqrt(0.5 * math.log(2 / alpha))

    def agree(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            x, y = (states[i] for i in pairs.pop())
            if not x.visits or not y.visits:
                continue
            bound = spread * (1 / math.sqrt(x.visits) + 1 / math.sqrt(y.visits))
            if abs(x.ends / x.visits - y.ends / y.visits) > bound:
                return False
            if any(abs(x.counts.get(c, 0) / x.visits - y.counts.get(c, 0) / y.visits) > bound for c in x.counts | y.counts):
                return False
            pairs += [(x.to[c], y.to[c]) for c in y.to if c in x.to and x.to[c] != y.to[c]]
        return True

    def fold(into: int, branch: int) -> None:
        pairs = [(into, branch)]
        while pairs:
            a, b = pairs.pop()
            x, y = states[a], states[b]
            x.visits += y.visits
            x.ends += y.ends
            for c, below in y.to.items():
                x.counts[c] += y.counts[c]
                if c in x.to:
                    pairs.append((x.to[c], below))
                else:
                    x.to[c] = below

    kept = [0]
    while branch := next(((k, c) for k in kept for c in sorted(states[k].to) if states[k].to[c] not in kept), None):
        parent, c = branch
        state = states[parent].to[c]
        match = next((k for k in kept if agree(k, state)), None)
        if match is None:
            kept.append(state)
        else:
            states[parent].to[c] = match
            fold(match, state)
    number = {s: i for i, s in enumerate(kept)}
    return [State(states[s].visits, states[s].ends, dict(states[s].counts), {c: number[t] for c, t in states[s].to.items()})
            for s in kept]


def log_likelihood(automaton: list[State], word: str) -> float:
    """Natural log of the probability of ``word``.

    Each state leaves a share to moves it has not seen, larger the more kinds of moves it
    has seen for its visits (Witten-Bell smoothing), so an automaton of few words is usable
    too.  A move never seen stays in its state.
    """
    def log_share(at: State, n: int) -> float:
        seen = len(at.counts) + (at.ends > 0)
        if n:
            return math.log(n / (at.visits + seen))
        return math.log(max(seen, 1) / (at.visits + max(seen, 1)) / max(SYMBOLS - seen, 1))

    at, total = automaton[0], 0.0
    for c in word:
        total += log_share(at, at.counts.get(c, 0))
        at = automaton[at.to[c]] if c in at.to else at
    return total + log_share(at, at.ends)


def credential_formats(samples: list[list[str]], enough: int = 20) -> list[list[State]]:
    """An automaton for each kind with ``enough`` values, and one for all rarer kinds together."""
    rare = sorted({value for sample in samples if len(sample) < enough for value in sample})
    return [learn_format(sample) for sample in [*(s for s in samples if len(s) >= enough), rare] if sample]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_from: int = 1000,
                 margin: float = 3.0) -> DataFrame:
    """Secrets in every text: doc_id, kinds, starts and ends of the known kinds in order of
    start, and format_starts and format_ends of further tokens in a credential format.

    Each format, and ordinary words, are learned from at most ``learn_from`` distinct
    values, chosen by hash from the whole corpus; kinds with few values share one format.
    A token counts if a format's log-likelihood exceeds that of ordinary words by
    ``margin``.  NULL texts have none; repeated rows are kept.  Offsets are code points.
    """
    found = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(_scan_texts, FOUND)(text_col).alias("found"))
                         .select("doc_id", "found.*"))
    values = (found.select(F.explode(F.arrays_zip("kinds", "texts")).alias("v")).select("v.kinds", "v.texts")
              .unionAll(found.select(F.lit("word"), F.explode("others"))).toDF("kind", "value").distinct())
    samples = {kind: [r["value"] for r in values.filter(F.col("kind") == kind)
                      .orderBy(F.xxhash64("value"), "value").limit(learn_from).collect()] for kind in (*KINDS, "word")}
    formats = credential_formats([samples[kind] for kind in KINDS])
    plain = learn_format(samples["word"])

    @F.pandas_udf("array<boolean>")
    def in_format(tokens: pd.Series) -> pd.Series:
        judge = lambda w: max(log_likelihood(f, w) for f in formats) - log_likelihood(plain, w) > margin
        return tokens.map(lambda ws: [bool(formats) and judge(w) for w in ws])

    tokens = F.arrays_zip("other_starts", "other_ends", "judged")
    return (found.withColumn("judged", in_format("others"))
            .withColumn("formats", F.filter(tokens, lambda t: t["judged"]))
            .select("doc_id", "kinds", "starts", "ends", F.col("formats.other_starts").alias("format_starts"),
                    F.col("formats.other_ends").alias("format_ends")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = find_secrets(corpus_table(spark, tables_dir, "documents"))
    span = lambda kind, start, end: F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))
    base = F.transform(F.arrays_zip("starts", "kinds", "ends"), lambda s: span(s["kinds"], s["starts"], s["ends"]))
    more = F.transform(F.arrays_zip("format_starts", "format_ends"), lambda s: span(F.lit("format"), s["format_starts"], s["format_ends"]))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    by_start = lambda a, b: F.coalesce(F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)), F.lit(0))
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(base, more), by_start)).alias("spans"))
