"""The conversation trie against one built in plain Python."""

import hashlib
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coinpulse.llm.prefix_trie import conversation_trie, trie_report, with_turns

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows = []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def report(spark, conversations):
    # An extra column has the name of one that the operator makes.
    rows = [(c, i, role, text, "extra") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=repr)


# Made-up turns; few different ones, so that conversations part at every place of a block.
TURN = st.sampled_from([("user", "a"), ("user", "bb"), ("", "")])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(-3, 9000), st.lists(TURN, max_size=10), min_size=1, max_size=12))
def test_any_conversations(spark, conversations):
    assert report(spark, conversations) == plain_trie(conversations)


def test_copies_and_long_conversations(spark):
    long = [("user", str(i)) for i in range(300)]
    conversations = {i: long[:20] for i in range(5000)} | {5000: long, 5001: long[:19] + [("user", "other")], 5002: []}
    assert report(spark, conversations) == plain_trie(conversations)


def test_awkward_rows(spark):
    # Made-up rows: NULL turn, role and text, a repeated row, and two rows with one turn number.
    rows = [(1, None, None, None, ""), (1, 0, "user", "x", ""), (1, 0, "user", "x", ""), (2, None, "", "", ""), (2, 3, "user", "x", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes, ends = conversation_trie(turns)
    texts = {r["key"]["depth"]: (r["n_convs"], r["role"], r["text"]) for r in with_turns(nodes, turns).collect()}
    assert texts == {0: (2, None, None), 1: (2, "", ""), 2: (2, "user", "x"), 3: (1, "user", "x")}
    assert {r["conv_id"]: r["key"]["depth"] for r in ends.collect()} == {1: 3, 2: 2}
    assert trie_report(turns.limit(0)).count() == 0
