"""The tree of shared beginnings against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from acctwatch.llm import conversation_tree as C

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """{conv_id: [(role, text), ...]} to sorted rows."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


def made_up(seed, n, depth):
    draw = random.Random(seed)
    texts = ["", "ja", "🙂 ok", "long " * 9]
    return {c * 3: [(draw.choice(["user", ""]), draw.choice(texts[:2 + d % 3])) for d in range(draw.randint(1, depth))]
            for c in range(n)}


def table(spark, conversations):
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_tree_equals_brute_force_over_sections_and_blocks(spark, monkeypatch):
    for name, value in (("SECTION", 2), ("TURN_BLOCK", 3)):
        monkeypatch.setattr(C, name, value)
    known = made_up(2, 60, 7)
    turns = C.ordered_turns(table(spark, known).repartition(8))
    # Conversations without turns belong to the root; the smallest one names it.
    extra = spark.createDataFrame([(-5,), (1,), (0,), (None,)], "conv_id long")
    assert rows_of(C.prefix_tree(turns, extra)) == brute_force({**known, -5: [], 1: []})


def test_copies_long_conversations_and_odd_rows(spark):
    long = [("user", str(i)) for i in range(600)]
    known = {7: long, 3: long[:599], 9: long[:64], 4: [("", "")], 12: long[:64]}
    df = table(spark, known).unionByName(spark.createDataFrame([(None, 1, "user", "lost", "x")], SCHEMA))
    got = rows_of(C.prefix_tree(C.ordered_turns(df)))
    assert len(got) == 602
    by_depth = {(r[0], r[1]): r for r in got}
    assert by_depth[3, 64][3:6] == (4, 1, 1) and by_depth[3, 0][3:6] == (5, 2, 2) and by_depth[7, 600][2] == 3
    assert by_depth[3, 64][7] == hashlib.sha256(b"9,12").hexdigest()
    assert by_depth[3, 0][6] == sum((3 if i < 64 else 1) * len(str(i)) for i in range(599))


def test_order_of_turns(spark):
    rows = [(1, 5, "b", "x", ""), (1, None, "z", "first", ""), (1, 5, "a", "y", ""), (1, 300, None, None, ""),
            (1, -9, "u", "second", ""), (1, 5, "a", "y", "")]
    got = C.ordered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [r.place for r in got] == list(range(6))
    assert [r.text for r in got] == ["first", "second", "y", "y", "x", ""]


def test_no_conversations(spark):
    assert C.prefix_tree(C.ordered_turns(spark.createDataFrame([], SCHEMA))).collect() == []
