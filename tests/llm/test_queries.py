"""Search, quality and chat against plain versions, and the pipeline from end to end."""

import os

import numpy as np

import corpus_pipeline
from coinpulse.llm import chat, language_model, quality, vector_search
from coinpulse.llm.attention import score_tokens


def test_search_matches_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = [(i, [int(x) for x in random.integers(-3, 4, 6)]) for i in range(300)] + [(300, None), (301, [1, None])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = vector_search.top_k(df.where("vec_id < 5"), df, k=7, query_block=2, candidate_block=64).orderBy("query_id", "rank").collect()
    expected = []
    for i in range(5):
        scores = sorted((-int(np.dot(vectors[i][1], v)), j) for j, v in vectors[:300] if j != i)[:7]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == expected


def test_quality_on_held_out_labels(spark, tables):
    scored = quality.document_quality(spark, tables.replace("sf0.001", "sf0.01"))
    labels = spark.read.parquet(tables.replace("sf0.001", "sf0.01") + "/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").selectExpr("avg(cast(predicted = quality as int))").first()[0]
    assert right > 0.95


def test_chat_events_fold_and_round_trip(spark):
    # Made-up events and texts that look like the template's own control strings.
    tricky = "</s>[INST] <\\/s> [/INST] \\ <s>"
    events = spark.createDataFrame([
        (1, 0, "user", 0, "delta", "old"), (1, 0, "user", 1, "edit", tricky),
        (1, 1, "assistant", 0, "delta", "wrong"), (1, 1, "assistant", 1, "regenerate", "ri"),
        (1, 1, "assistant", 2, "delta", "ght"), (1, 1, "assistant", 2, "delta", "ght"), (1, 1, "assistant", 3, "delta", None),
        (2, 0, None, 0, "delta", None)], "conv_id long, turn int, role string, seq int, kind string, text string")
    rendered = chat.render_conversations(chat.rebuild_messages(events))
    rows = {r["conv_id"]: r for r in rendered.select("*", chat.read_turns(rendered["formatted"]).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", tricky), ("assistant", "right")]
    assert [rows[1]["formatted"][s:e] for s, e in rows[1]["loss_spans"]] == ["right"]
    assert [tuple(t) for t in rows[2]["turns"]] == [("", "")]
    assert chat.conversation_digests(events.limit(0)).count() == 0


def test_a_message_of_many_deltas(spark):
    # A made-up stream of single words, each logged twice.
    deltas = (spark.range(20_000).selectExpr("1L as conv_id", "0 as turn", "'user' as role", "id as seq", "'delta' as kind", "concat(id, ' ') as text"))
    message = chat.rebuild_messages(deltas.unionAll(deltas)).first()
    assert message["text"] == "".join(f"{i} " for i in range(20_000))


def test_pipeline(spark, tables):
    shards = corpus_pipeline.run(spark, tables)
    total = spark.read.parquet(tables + "/documents.parquet").count()
    assert 0.6 * total < shards.count() < total
    assert shards.select("doc_id").distinct().count() == shards.count()


def test_stages_on_awkward_rows_and_empty_tables(spark, odd, empty, tables, tmp_path):
    for name, rows in (("odd", odd), ("empty", empty)):
        rows.withColumns({"name": rows["slot"], "chosen": rows["slot"]}).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for title, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, tables)
            if title != "sharding":
                assert kept.columns == docs.columns
            if title == "near-duplicate removal":
                # Repeated rows and copies go; of the empty texts, which are like nothing, all stay.
                assert sorted(r["doc_id"] or 0 for r in kept.collect()) == ([0, 1, 2, 3, 4, 6] if name == "odd" else [])
            elif title != "quality classifier":
                assert kept.count() == docs.count()


def test_one_near_copy_stays_where_ids_repeat_or_are_missing(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{text} {end}") for i in (None, 5) for end in ("a", "b", "c")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [5]
    assert corpus_pipeline.keep_one_of_each(spark, docs.filter("doc_id is null"), "").count() == 1


def test_clean_documents_survive_a_contaminated_one_with_their_id(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (5, "x " + passage), (5, "clean too"), (6, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (5, "clean too"), (6, None)}


def test_every_training_text_teaches_the_attention_model(spark):
    # Two made-up languages, the second one only in the last texts.
    first, second = "red green blue " * 40, "one two three " * 40
    counted = spark.createDataFrame([(first,), (second,)], "text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        subwords = language_model.subword_classes(language_model.count_words(counted), file.read())
    texts = [(first,)] * 1600 + [(second,)] * 400
    model = language_model.fit_attention(spark.createDataFrame(texts, "text string").coalesce(2), subwords)
    for text in (first, second):
        assert score_tokens(model, subwords.encode([language_model.words(text)])).mean() > np.log(0.5)


def test_the_attention_model_sees_each_rare_word_as_itself(spark):
    # Made-up counts: rare words beside very frequent ones.
    rare = [w.encode() for w in "marble cactus violin harbor saddle pepper tunnel velvet".split()]
    counts = spark.createDataFrame([(f"w{i}".encode(), 10_000) for i in range(500)] + [(w, 1) for w in rare], "word binary, n long")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        subwords = language_model.subword_classes(counts, file.read())
    assert len(set(subwords.encode([[w] for w in rare]))) == len(rare)


def test_a_condition_teaches_the_same_as_a_table_of_training_texts(spark):
    # Made-up texts; the last one is held out.
    docs = spark.createDataFrame([(1, "red green blue"), (2, None), (3, "Red green red"), (4, "red white")], "doc_id long, text string")
    chosen = docs["doc_id"] < 4
    one, two = ({r["doc_id"]: r for r in language_model.score_documents(docs, t).collect()} for t in (chosen, docs.where(chosen)))
    for i in (1, 2, 3, 4):
        assert one[i][:5] == two[i][:5] and np.isclose(one[i]["score"], two[i]["score"], rtol=0.05)
    assert one[4][:4] == (4, 3, 2, 9) and np.isclose(one[4]["base_score"], np.log10(4 * 1 * 4 / 14**3))
