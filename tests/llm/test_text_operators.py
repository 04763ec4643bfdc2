"""Text operators against plain versions of themselves.  All texts are made up."""

import re
import tracemalloc
from collections import defaultdict

import numpy as np

from coinpulse.llm import decontamination, near_duplicates, pii, secrets
from coinpulse.llm.attention import AttentionModel, Buffers, _slopes, blocks, score_tokens, train
from coinpulse.llm.components import connected_components
from coinpulse.llm.language_model import SYMBOLS, shortest_codes, words


def test_hidden_personal_data_maps_back_to_the_source():
    cases = ["write to anna [at] mail dot example dot org today", "wrіte to аnna@example.org",
             "call five five five oh one two three four five six now"]
    found = [[(text[s:e], pii.KINDS[k]) for s, k, e in pii.hidden_spans(text)] for text in cases]
    assert found[0] == [("anna [at] mail dot example dot org", "email")]
    assert found[1] == [("аnna@example.org", "email")]
    assert found[2] == [("five five five oh one two three four five six", "phone")]
    assert pii.hidden_spans("we met at noon, at the dot of the line") == []


def test_base_personal_data_matches_plain_patterns():
    text = "a@b.c@d.e, x@b@c.de 1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 4111 1111 1111 1111 +1 (555) 010-9999 ++12 34"
    plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    plain += [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    found = [(s, e) for s, k, e in pii.base_spans(text) if k < 2]
    assert sorted(plain) == sorted(found)


def test_learned_formats_tell_credentials_from_words():
    random = np.random.default_rng(3)
    keys = ["".join(random.choice(list("0123456789abcdef"), 24)) for _ in range(300)]
    words = ["".join(random.choice(["ing", "tion", "er", "the", "ly", "on"], 7)) for _ in range(300)]
    key, word = secrets.learn_format(keys[:200]), secrets.learn_format(words[:200])
    right = [secrets.log_likelihood(key, k) > secrets.log_likelihood(word, k) for k in keys[200:]]
    right += [secrets.log_likelihood(word, w) > secrets.log_likelihood(key, w) for w in words[200:]]
    assert np.mean(right) > 0.98


def test_passages_in_blocks_and_near_matches(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "x " + item.upper()), (2, item.replace("four", "four more")), (3, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "x"), (9, None)], "item_id long, text string")
    for block_bytes in (10**6, 5):
        found = {r["doc_id"]: r for r in decontamination.find_passages(docs, bench, block_bytes=block_bytes).collect()}
        assert found[1]["hit_words"] == list(range(12)) and sorted(found[1]["items"]) == ["7", "8"]
        assert found[2]["items"] == [] and found[2]["near_items"] == ["7"] and found[3]["near_items"] == []


def test_similarity_estimates(spark):
    random = np.random.default_rng(1)
    for share in (0.3, 0.75, 0.95):
        common = random.integers(0, 2**63, int(2000 * share)).astype(np.uint64)
        rest = random.integers(0, 2**63, (2, 1000 - len(common) // 2)).astype(np.uint64)
        a, b = (np.unique(np.concatenate([common, r])) for r in rest)
        exact = len(common) / (len(a) + len(b) - len(common))
        sketches = [near_duplicates.registers(x)[None] for x in (a, b)]
        assert abs(near_duplicates.similarity(*sketches, np.array([len(a)]), np.array([len(b)]))[0] - exact) < 0.15
    both = np.union1d(a, b)
    assert (np.maximum(near_duplicates.registers(a), near_duplicates.registers(b)) == near_duplicates.registers(both)).all()


def test_parities_never_overstate_a_difference():
    random = np.random.default_rng(6)
    for size in (1, 100, 5000):
        a, b = (np.unique(random.integers(0, 3 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in "ab")
        places = np.bitwise_count((near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64)).sum()
        assert places <= len(np.setxor1d(a, b))
    assert not near_duplicates.parities(a[:0]).any()


def test_groups_match_all_pairs(spark):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = list(random.choice(words, 120))
        for edits in (0, 1, 2, 3, 4, 8):
            copy = list(base)
            for at in random.integers(0, 120, edits):
                copy[at] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = defaultdict(set)
    for node, root in connected_components(links).collect():
        roots[root].add(node)
    assert roots == {0: set(range(41)), 100: {100, 101}}


def test_attention_model_is_causal_and_learns():
    random = np.random.default_rng(4)
    # A made-up language: each token is followed by the next one, three times in four.
    def text():
        out = [int(random.integers(8))]
        while len(out) < 200:
            out.append((out[-1] + 1) % 8 if random.random() < 0.75 else int(random.integers(8)))
        return bytes(out)
    model = train([text() for _ in range(60)], 9, epochs=60, at_once=64)
    held_out = text()
    scores = score_tokens(model, [held_out])
    assert len(scores) == 201 and scores.mean() > np.log(1 / 8) * 0.75
    changed = score_tokens(model, [held_out[:100] + bytes(100)])
    assert np.allclose(scores[:100], changed[:100], atol=1e-4)


def test_the_language_model_tells_all_subwords_apart():
    # Made-up counts: few frequent subwords and many rare ones.
    codes = shortest_codes(1 / np.arange(1.0, 20_001.0))
    assert len(set(codes)) == 20_000 and len(codes[0]) == 1
    starts = {code[:n] for code in codes for n in range(len(code))}
    assert not starts & set(codes)
    assert 1 - 1e-3 < sum(float(SYMBOLS) ** -len(code) for code in codes) <= 1 + 1e-9


def test_few_credentials_still_teach_a_format():
    random = np.random.default_rng(8)
    # Made-up credentials: too few of each kind for a format of its own.
    keys = ["".join(random.choice(list("0123456789abcdef"), 32)) for _ in range(40)]
    words = ["".join(random.choice(["ing", "tion", "er", "the", "ly", "on"], 7)) for _ in range(300)]
    formats, plain = secrets.credential_formats([keys[:7], [], keys[7:11]]), secrets.learn_format(words[:200])
    assert len(formats) == 1
    judge = lambda w: secrets.log_likelihood(formats[0], w) - secrets.log_likelihood(plain, w) > 3
    assert all(map(judge, keys[11:])) and not any(map(judge, words[200:]))


def test_disguised_addresses_do_not_depend_on_other_words():
    for address, kind in (("jane at example.com", "maybe_email"), ("jane @ example.com", "email"),
                          ("jane.doe AT mail.example.com", "maybe_email"), ("jane dot doe (at) example.com", "email"),
                          ("jane at example dot com", "email")):
        for text in (f"ask {address} today", f"an anecdote: {address}"):
            assert [(text[s:e], pii.HIDDEN_KINDS[k]) for s, k, e in pii.hidden_spans(text)] == [(address, f"hidden_{kind}")]
    assert pii.hidden_spans("it stood at 3.5 points, an anecdote") == []


def test_prose_is_no_hidden_address():
    for text in ("look at example.com", "we arrived at noon.Then it rained", "join us at home.it is warm", "she works at amazon.com"):
        assert all(pii.HIDDEN_KINDS[k] == "hidden_maybe_email" for _, k, _ in pii.hidden_spans(text))
    assert pii.hidden_spans("we arrived at noon.Then it rained") == []


def test_hidden_finds_inside_plain_ones_are_left_out():
    # Many made-up addresses, every other one in disguise.
    text = " ; ".join(f"u{i}@mail.example.org ; v{i} [at] mail.example.org" for i in range(3000))
    assert len(pii.base_spans(text)) == 3000
    found = pii.hidden_spans(text)
    assert len(found) == 3000 and all(text[s] == "v" and text[e - 3 : e] == "org" for s, _, e in found)


def test_attention_slopes_are_those_of_the_loss_and_take_little_new_memory():
    random = np.random.default_rng(6)
    texts = [bytes(random.integers(0, 63, n).tolist()) for n in (0, 5, 700, 900)]
    model, room = train(texts, 64, at_once=8, epochs=3), Buffers()
    inputs = blocks(texts, model.end)
    tracked = [_slopes(model, *inputs, room)]
    tracemalloc.start()
    tracked.append(_slopes(model, *inputs, room))
    new = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert new < 64 * 4 * inputs[0].size  # less than one table of shares
    for part, slopes in enumerate(tracked[1]):
        assert np.array_equal(slopes, tracked[0][part])
        step, loss = 0.02 * slopes / np.abs(slopes).max(), []
        for sign in (1, -1):
            parts = model.parts()
            parts[part] = parts[part] + sign * step
            loss.append(-score_tokens(AttentionModel(*parts), texts).mean(dtype=np.float64))
        assert np.isclose(loss[0] - loss[1], 2 * (slopes * step).sum(), rtol=0.02)


def test_words_end_at_ascii_white_space_only():
    for text in ("", None, " ", " a  B\tc\n", "\x1c a\x1dB \x85 É x y\x0b\x0cz\r", "a", "\x00 q\x00r", " \x1f "):
        assert words(text) == (text or "").encode().lower().split()
