"""Scoring texts with a language model over subwords.

Words are split into the subwords of a public vocabulary, and every subword is written in a
few symbols: frequent ones in a single one, rare ones in up to four, no code being the start
of another.  A causal self-attention model gives the probability of each symbol after all
symbols before it in its window, so the product is that of the subwords themselves, and the
probabilities of all texts add up to 1.  Word counts of the corpus give a unigram score beside it.

The most frequent words, a bounded list, go to every task; the counts of all others are
looked up by a join, which then has no frequent keys.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coinpulse.llm.attention import AttentionModel, log_shares, score_tokens, train
from coinpulse.llm.storage import checkpointed, corpus_table, slices

#: Symbols that subwords are written in; the end of a text is one more.
SYMBOLS = 63
END = b""
ENCODED = "codes binary, n_tokens long, n_listed long, listed_base double, other_words array<binary>"


@dataclass
class Tokens:
    """The words of some texts and an END after each: which distinct ones, and where texts start."""

    distinct: np.ndarray
    which: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series) -> Tokens:
        """Words are runs of characters other than ASCII white space, with A-Z in lower case."""
        plain = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.string()).fill_null("")))
        # What follows the last space is the END.
        split = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(plain, "", " ")))
        flat = split.flatten().dictionary_encode()
        return cls(flat.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), flat.indices.to_numpy(), split.offsets.to_numpy())


def words(text: str | None) -> list[bytes]:
    """The words of one text."""
    tokens = Tokens.of(pd.Series([text], dtype=object))
    return tokens.distinct[tokens.which[:-1]].tolist()


@dataclass
class Subwords:
    """A subword vocabulary with the symbols of each id."""

    tokenizer: bytes
    symbols: list[bytes]

    def __post_init__(self):
        self.codes: dict[bytes, bytes] = {END: b""}

    def __reduce__(self):
        return Subwords, (self.tokenizer, self.symbols)

    def learn_words(self, new: list[bytes], keep: int = 1_000_000) -> None:
        """Split words not met before.  What is known is forgotten beyond ``keep`` words."""
        if len(self.codes) > keep:
            self.__post_init__()
        new = [w for w in new if w not in self.codes]
        for word, ids in zip(new, split_words(self.tokenizer, new), strict=True):
            self.codes[word] = b"".join(map(self.symbols.__getitem__, ids))

    def encode_tokens(self, tokens: Tokens) -> list[bytes]:
        """The symbols of each text."""
        distinct = tokens.distinct.tolist()
        self.learn_words(distinct)
        codes = pa.array(map(self.codes.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(pa.array(tokens.which))
        ends = np.frombuffer(codes.buffers()[1], np.int64)[tokens.starts].tolist()
        joined = memoryview(codes.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The symbols of each text, given as its words."""
        return self.encode_tokens(Tokens.of(pd.Series([b" ".join(ws).decode() for ws in texts], dtype=object)))


def split_words(tokenizer: bytes, listed: list[bytes]) -> Iterator[list[int]]:
    """Subword ids of each word; a word without any is the unknown one."""
    processor = SentencePieceProcessor(model_proto=tokenizer)
    for i in range(0, len(listed), 50_000):
        for ids in processor.encode([w.decode() for w in listed[i : i + 50_000]], num_threads=1):
            yield ids or [processor.unk_id()]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts, with one END per text, pre-counted in each task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch.iloc[:, 0], 20_000_000):
                tokens = Tokens.of(part)
                yield pd.DataFrame({"word": tokens.distinct, "n": np.bincount(tokens.which, minlength=len(tokens.distinct))})
    return docs.select(text_col).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shortest_codes(weights: np.ndarray, symbols: int = SYMBOLS) -> list[bytes]:
    """Codes with the least mean length in which none is the start of another (Huffman's)."""
    codes = [b""] * len(weights)
    heap = [(weight, i, [i]) for i, weight in enumerate(weights.tolist())]
    heapq.heapify(heap)
    # With a smaller first group, all others are full.
    together = 2 + (len(heap) - 2) % (symbols - 1)
    while len(heap) > 1:
        group = [heapq.heappop(heap) for _ in range(together)]
        for symbol, (_, _, members) in enumerate(reversed(group)):
            for i in members:
                codes[i] = bytes([symbol]) + codes[i]
        heapq.heappush(heap, (sum(g[0] for g in group), group[0][1], [i for g in group for i in g[2]]))
        together = symbols
    return codes


def subword_classes(counts: DataFrame, tokenizer: bytes) -> Subwords:
    """Symbols, the classes that the model tells apart, for all subwords, from the words' counts."""
    size = SentencePieceProcessor(model_proto=tokenizer).get_piece_size()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            split = list(split_words(tokenizer, list(batch["word"])))
            times = np.repeat(batch["n"].to_numpy(), [len(ids) for ids in split])
            total += np.bincount([i for ids in split for i in ids], times, size).astype(np.int64)
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    seen = counts.filter(F.col("word") != F.lit(END)).mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    weight = np.full(size, 0.5)
    for row in seen:
        weight[row["id"]] += row["n"]
    return Subwords(tokenizer, shortest_codes(weight))


def fit_attention(training: DataFrame, subwords: Subwords, passes: int = 2, text_col: str = "text") -> AttentionModel:
    """An attention model that every text of ``training`` teaches, once a pass."""
    return fit_encoded(training.select(_encoder(training.sparkSession.sparkContext.broadcast(({}, subwords)))(text_col)["codes"].alias("codes")), passes)


def fit_encoded(encoded: DataFrame, passes: int = 2) -> AttentionModel:
    """An attention model that all ``codes`` of ``encoded`` teach, once a pass.

    The encoded texts are dealt out evenly and put in the order of a hash of their row
    numbers, so every partition is a mixture of the corpus, however that is sorted.  In a pass
    each partition goes on from the same weights with its own texts; the mean of the results,
    weighted by symbols, starts the next pass.  Only sums leave the tasks.
    """
    spark, classes = encoded.sparkSession, SYMBOLS + 1
    coded = checkpointed(encoded.select("codes", F.monotonically_increasing_id().alias("row"))
                         .repartition(max(1, encoded.rdd.getNumPartitions())).sortWithinPartitions(F.xxhash64("row")).select("codes"))
    model = train([], classes)
    for turn in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pd.DataFrame], shared: Broadcast = shared, turn: int = turn) -> Iterator[pd.DataFrame]:
            model, learned = shared.value, 0
            for batch in batches:
                for part in slices(batch["codes"]):
                    codes = list(part)
                    if not turn and not learned:
                        model = train([], classes, start=model)
                        model.bias[:] = log_shares(np.bincount(np.frombuffer(b"".join(codes), np.uint8), minlength=classes))
                    model = train(codes, classes, at_once=64, rate=0.01 / (1 + turn), seed=turn, start=model)
                    learned += sum(map(len, codes)) + len(codes)
            if learned:
                weights = np.concatenate([p.ravel() for p in model.parts()]).astype(np.float64)
                yield pd.DataFrame({"place": np.arange(len(weights)), "total": weights * learned, "learned": learned})

        sums = (coded.mapInPandas(learn, "place int, total double, learned long")
                .groupBy("place").agg((F.sum("total") / F.sum("learned")).alias("mean")).orderBy("place").collect())
        if sums:
            means = np.array([r["mean"] for r in sums], np.float32)
            model = model.with_weights(means)
    return model


def _encoder(shared: Broadcast) -> Callable:
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        counts, subwords = shared.value
        tokens = Tokens.of(texts)
        n = np.fromiter((counts.get(w, 0) for w in tokens.distinct), np.int64, len(tokens.distinct))
        first, listed = tokens.starts[:-1], (n > 0)[tokens.which]
        other = tokens.distinct[tokens.which[~listed]]
        return pd.DataFrame({
            "codes": subwords.encode_tokens(tokens),
            "n_tokens": np.diff(tokens.starts), "n_listed": np.add.reduceat(listed, first, dtype=np.int64),
            "listed_base": np.add.reduceat(np.log10(n + 1)[tokens.which], first),
            "other_words": np.split(other, np.cumsum(np.add.reduceat(~listed, first, dtype=np.int64))[:-1])})

    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([of_texts(part) for part in slices(texts)], ignore_index=True)
    return F.pandas_udf(encode, ENCODED)


def _scorer(shared: Broadcast) -> Callable:
    def score(codes: pd.Series) -> pd.Series:
        scores = []
        for part in slices(codes):
            start = np.cumsum([0, *(len(code) + 1 for code in part)])[:-1]
            scores.append(np.add.reduceat(score_tokens(shared.value, list(part)), start, dtype=np.float64) / np.log(10))
        return pd.Series(np.concatenate(scores))
    return F.pandas_udf(score, "double")


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Counts of all words from some frequency on, ``most`` words at most."""
    # Few counts differ: n words with counts of their own take n * n / 2 tokens.
    words_by_count = counts.groupBy("n").agg(F.count("*").alias("words"))
    least = (words_by_count.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("n"))))
             .where(F.col("words") <= most).agg(F.min("n")).first()[0])
    return {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= F.lit(least)).collect()}


def score_documents(docs: DataFrame, training: DataFrame | Column, tokenizer: str | None = None, listed_words: int = 100_000) -> DataFrame:
    """Log10 probabilities of every text in ``docs``, learned from the texts of ``training``,
    which is a table or a condition on ``docs``; with a condition each text is encoded once.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    ``training``), train_tokens, base_score (unigrams with add-one smoothing) and score
    (the attention model).  All counts and the attention weights are learned from the whole
    of ``training``.  ``tokenizer`` is a sentencepiece model file, by default that in
    TOKENIZER_DIR.  NULL texts count as empty; repeated rows are kept; without training
    texts nothing is known.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()
    if isinstance(training, Column):
        texts, learned = docs.select("doc_id", "text", F.lit(True).alias("scored"), training.alias("learned")), docs.where(training)
    else:
        texts, learned = docs.select("doc_id", "text", F.lit(True).alias("scored"), F.lit(False).alias("learned")), training
        texts = texts.unionAll(training.select(F.lit(None), "text", F.lit(False), F.lit(True)))
    counts = checkpointed(count_words(learned))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    total = size["tokens"] + size["distinct"] + 1
    subwords = subword_classes(counts, vocabulary)
    encode = _encoder(spark.sparkContext.broadcast((frequent_words(counts, listed_words), subwords)))
    encoded = checkpointed(texts.select("doc_id", "scored", "learned", encode("text").alias("s")).select("doc_id", "scored", "learned", "s.*"))
    score = _scorer(spark.sparkContext.broadcast(fit_encoded(encoded.where("learned"))))

    rows = checkpointed(encoded.where("scored").withColumn("score", score("codes")).drop("codes", "scored", "learned"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    others = (rows.select("row", F.explode("other_words").alias("word")).join(counts, "word", "left").groupBy("row")
              .agg(F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base")))
    plus = lambda listed, other: F.col(listed) + F.coalesce(other, F.lit(0))
    return rows.join(others, "row", "left").select(
        "doc_id", "n_tokens", plus("n_listed", "found").alias("n_known"), F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (plus("listed_base", "base") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that six sevenths of the ids teach."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
