"""The prefix trie against a dictionary of all prefixes, over small made-up conversations."""

import hashlib
import random

import pytest

from poolscope.llm.conversation_trie import prefix_trie, skeleton_starts

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shard string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)

    def saved(node):
        return (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)

    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
                  sum(map(saved, below)), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed,same", [(1, 0), (2, 60), (3, 150)])
def test_trie_equals_brute_force(spark, seed, same):
    rng = random.Random(seed)
    talks = {c: [(rng.choice("ua"), "w " * rng.randint(0, 2)) for _ in range(rng.randint(0, 6))] for c in range(150)}
    talks |= {c: talks[149] for c in range(same)}  # one conversation that many repeat
    rows = [(c, None if t == 0 else t, r or None, x or None, "d", "s") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no id", "d", "s")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie(turns, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(talks)


def test_odd_conversations(spark):
    long = [("u", f"word{i}") for i in range(3000)]
    talks = {7: long, 12: long[:2999], -3: [("u", "a"), ("u", "a")]}
    rows = [(c, t, r, x, "d", "s") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 1 + 3000 + 2 and found[-3, 0].n_leaves == 2 and found[-3, 0].saved_tokens == 2999
    assert (found[7, 3000].parent_conv_id, found[7, 2999].n_convs, found[7, 1].parent_conv_id) == (7, 2, -3)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skeleton_nodes_keep_the_shard_they_began_in():
    # shard 2 ends on another path than it begins with, so its nodes below depth 1 end there
    assert skeleton_starts([(0, 0, 3), (2, 2, 1), (3, 2, 0)]) == {0: [0], 2: [0, 0, 0], 3: [0, 0, 2]}
