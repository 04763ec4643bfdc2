"""Near-duplicate documents by SetSketch registers.

A text is the set of its five-word shingles.  Its sketch has registers that hold truncated
minima of hashed shingles on an exponential scale; similar sets agree in many registers.
Texts that agree in all registers of a band meet in a bucket.  Each is compared with the first
text that it meets anywhere, then with a pivot of each bucket and at last with the bucket's other
members, always those of other groups only, so a copy costs about one comparison.  Of the
last pairs, parities rule out most: a set's shingles are dealt
over places, and each place keeps whether it got an odd number.  Two sets differ in at least
as many shingles as places.  A comparison first estimates the similarity from both sketches
by maximum likelihood; what may be similar enough is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coinpulse.llm.components import connected_components
from coinpulse.llm.storage import checkpointed, corpus_table, slices

WORDS = 5
BANDS, BAND_SIZE = 32, 4
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: Odd multipliers make a permutation of the 32-bit numbers each, one per register.
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**31, BANDS * BAND_SIZE).astype(np.uint32) * np.uint32(2) + np.uint32(1)
#: Places for parities, in 64-bit numbers.
PARITY_LONGS = 16
#: Parts into which the sets that meet one pivot, or form one group, are dealt.
PARTS = 32
#: The bands are the registers, those of a band read as one number.
SKETCH = "n_shingles long, node binary, bands array<long>"
SETS = "node binary, n long, shingles binary, parities array<long>"


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; fewer words are one shingle.

    Words are runs of characters other than ASCII white space, with A-Z in lower case."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    if not size:
        return hashes
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - size + 1 + i]
        joined ^= joined >> np.uint64(29)
    return np.unique(joined * np.uint64(0xBF58476D1CE4E5B9))


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes; the larger one of two is that of the union."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    for part in np.array_split(short, len(short) // 8192 + 1):
        if len(part):
            np.minimum(least, (part * MULTIPLIERS[:, None]).min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bit for each place: whether an odd number of the hashes falls there."""
    counts = np.bincount((hashes % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given rows of registers and sizes.

    How many registers are larger, smaller and equal follows from the similarity and the
    two sizes; the likelihood is maximised over a grid."""
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more - less
    part_a, part_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    larger = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0, 1, 101):
        p, q = larger(part_a - part_b * j), larger(part_b - part_a * j)
        value = more * np.log(p) + less * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-9))
        value[j > np.minimum(part_a / part_b, part_b / part_a) + 0.005] = -np.inf
        better = value > best
        best[better], found[better] = value[better], j
    return found


def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        hashes = shingles(text)
        if not len(hashes):
            rows.append((0, None, None))
            continue
        rows.append((len(hashes), _node(hashes), registers(hashes).view(np.int64)))
    return pd.DataFrame(rows, columns=["n_shingles", "node", "bands"])


def _node(hashes: np.ndarray) -> bytes:
    """Name of a set."""
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for texts in slices(batch["text"]):
            rows = [(_node(x), len(x), x.tobytes(), parities(x)) for x in map(shingles, texts)]
            yield pd.DataFrame(rows, columns=["node", "n", "shingles", "parities"])


def _may_be_similar(least: float):
    def judge(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows = [np.array(x.to_list(), np.int64).reshape(len(x), BANDS).view(np.uint16) for x in (a, b)]
        return pd.Series(similarity(*rows, size_a.to_numpy(), size_b.to_numpy()) >= least)
    return F.pandas_udf(judge, "boolean")


def _similar(percent: int):
    def judge(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(found, dtype=bool)
    return F.pandas_udf(judge, "boolean")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` percent.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links), kept (whether that is the row's own id), text_hash (xxhash64, to
    tell rows with the same id apart) and chosen.  Chosen are one id and text of each group,
    also where ids repeat or are NULL.  Equal sets are one node, so copies cost nothing
    further.  A text without words is linked with nothing.  Rows with the same id and text
    are alike; a NULL id is never smallest, and a group of NULL ids only has a NULL
    component_id and is kept.

    Two texts at exactly 75 percent miss each other in all bands once in 200,000 times;
    more similar ones less often.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = checkpointed(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.pandas_udf(_sketch, SKETCH)("text").alias("s"))
                        .select("doc_id", "text_hash", "s.*"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = rows.filter("n_shingles > 0").groupBy("node").agg(
        F.min(own).alias("least"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    bands = nodes.select("node", F.posexplode("bands").alias("number", "registers")).select("node", F.xxhash64("number", "registers").alias("band"))
    # Most bands belong to one set only.  Counting them first keeps the rest of the work small.
    shared = bands.groupBy("band").count().filter("count > 1")
    members = checkpointed(bands.join(shared, "band", "left_semi"))

    met = members.select("node").distinct()
    candidates = checkpointed(nodes.join(met, "node").select("node", "n", "bands"))
    wanted = nodes.join(met, "node").select("least.doc_id").distinct()
    sets = checkpointed(
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
        .select("text").mapInPandas(_sets, SETS)
        .join(met, "node", "left_semi").dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda x: candidates.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bands").alias(f"r_{x}"))
        full = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}"))
        # Many sets may meet the same pivot: its own set is copied for every part of them.
        part = F.pmod(F.xxhash64("a"), F.lit(PARTS)).alias("part")
        pivots = lambda columns: pairs.select("b", part).distinct().join(columns, "b")
        likely = checkpointed(
            pairs.select("a", "b", part).join(side("a"), "a").join(pivots(side("b")), ["b", "part"])
            .filter(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
            .filter(_may_be_similar(percent / 100 - 0.25)("r_a", "r_b", "n_a", "n_b")).select("a", "b", "part"))
        copied = likely.select("b", "part").distinct().join(full("b"), "b")
        return checkpointed(likely.join(full("a"), "a").join(copied, ["b", "part"]).filter(_similar(percent)("s_a", "s_b")).select("a", "b"))

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs whose ends are not in one group yet."""
        root = lambda x: groups.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}"))
        return (pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
                .filter("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b"))

    # One comparison a set joins most copies: with the first of all sets that it meets.
    first = members.groupBy("band").agg(F.min("node").alias("b"))
    links = confirmed(members.join(first, "band").groupBy(F.col("node").alias("a")).agg(F.min("b").alias("b")).filter("a <> b"))
    # Then with a pivot of each bucket, which differs from bucket to bucket.
    pivots = members.groupBy("band").agg(F.min_by("node", F.xxhash64("band", "node")).alias("b"))
    met_pivots = members.join(pivots, "band").select(F.col("node").alias("a"), "b").filter("a <> b").distinct()
    links = links.unionAll(confirmed(apart(met_pivots, connected_components(links))))
    groups = connected_components(links)
    placed = members.join(groups, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("band")
    open_members = checkpointed(placed.join(mixed, "band").join(sets.select("node", "n", "parities"), "node"))
    others = open_members.select(*(F.col(c).alias(f"{c}_b") for c in open_members.columns))
    # Similar enough sets differ in few shingles, measured by their sizes.
    differing = " + ".join(f"bit_count(parities[{i}] ^ parities_b[{i}])" for i in range(PARITY_LONGS))
    across = (open_members.join(others, F.expr(
                  f"band = band_b and root < root_b and {100 + percent} * ({differing}) <= {100 - percent} * (n + n_b)"))
              .select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct())
    groups = connected_components(links.unionAll(confirmed(checkpointed(across))))

    # A large group is looked up in parts, too.
    linked = nodes.select("node", "least").join(groups, "node").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)))
    partly = linked.groupBy("root", "part").agg(F.min("least").alias("least"))
    named = partly.select("root", "part").join(partly.groupBy("root").agg(F.min("least").alias("best")), "root")
    of_node = linked.join(named, ["root", "part"]).select("node", "best")
    alone = nodes.join(groups, "node", "left_anti").select("node", F.col("least").alias("best"))
    return (rows.join(of_node.unionAll(alone), "node", "left")
            .withColumn("best", F.coalesce("best", own))
            .withColumn("component_id", F.col("best.doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash",
                    own.eqNullSafe(F.col("best")).alias("chosen")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one document of each that is kept."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents")).drop("chosen")
