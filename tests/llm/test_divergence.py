"""Source divergence against plain Python, with exact values and ranks."""

import re
from collections import Counter, defaultdict

import pytest

from coinpulse.llm.divergence import overused_words, source_divergence, source_totals, word_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(docs, min_docs, top):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        texts[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)

    def shares(count, kept):
        total = sum(count[w] for w in kept)
        return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

    def value(p, q):
        return (p - q) ** 2 // (p + q)

    pairs, words = [], []
    for lang, held in texts.items():
        kept = [w for w, n in held.items() if n >= min_docs]
        sources = [s for of, s in counts if of == lang]
        every = shares(sum((counts[lang, s] for s in sources), Counter()), kept)
        own = {s: shares(counts[lang, s], kept) for s in sources}
        for s in sources:
            pairs += [(lang, s, o, sum(value(own[s][w], own[o][w]) for w in kept)) for o in sources if o != s]
            over = sorted((-value(own[s][w], every[w]), w.encode(), w) for w in kept if counts[lang, s][w] and own[s][w] > every[w])
            words += [(lang, s, w, -v, i) for i, (v, _, w) in enumerate(over[:top], 1)]
    return sorted(pairs), sorted(words)


def audit(spark, docs, min_docs, top, tile=256, task_counts=1000):
    df = spark.createDataFrame([(*d, 0) for d in docs], "lang string, source string, text string, n int")
    counts = word_counts(df, min_docs)
    totals = source_totals(df, counts)
    return (sorted(map(tuple, source_divergence(counts, totals, tile, task_counts).collect())),
            sorted(map(tuple, overused_words(counts, totals, top).collect())))


# Made-up texts: ties, words beyond ASCII, NULLs in every column, a repeated row, a long text
# and a language none of whose words is kept.
DOCS = [("en", "a", "one two two Three ÄB äb"), ("en", "b", "one ONE two four four"), ("en", "b", "one ONE two four four"),
        ("en", None, "five_six seven8nine"), ("en", "c", None), (None, "a", "one"), (None, None, "one two"), (None, "b", ""),
        ("en", "d", "seven five nine six " * 250_000), ("de", "a", "einmal"), ("de", "b", "zweimal")]


@pytest.mark.parametrize("tile, task_counts", [(2, 3), (256, 1000)])
def test_matches_plain_python(spark, tile, task_counts):
    assert audit(spark, DOCS, 2, 3, tile, task_counts) == plain_audit(DOCS, 2, 3)


def test_empty_table(spark):
    assert audit(spark, [], 2, 3) == ([], [])
