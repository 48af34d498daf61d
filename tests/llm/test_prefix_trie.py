"""Test the prefix trie against a tuple-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import LOW_THRESHOLD_CONF, rows_of
from wardstat.llm.prefix_trie import build_prefix_trie
from wardstat.session import settings_in_force

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(chats):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in filter(None, ids_by_prefix):
        children[path[:-1]].append(path)

    def build_report_row(path):
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[path]
            if len(chats[conv_id]) == len(path)
        )
        return (
            *(
                ids_by_prefix[path][0],
                len(path),
                ids_by_prefix[path[:-1]][0] if path else None,
            ),
            *(
                len(ids_by_prefix[path]),
                len(children[path]),
                sum(not children[other] for other in subtree),
            ),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_report_row, ids_by_prefix))


def make_branching_chats(seed):
    """Generate chats with shared prefixes. About a third are identical, and a few are long."""
    rng = random.Random(seed)
    turn_pool = [
        (role, text)
        for role in ("user", "assistant", "")
        for text in ("", "hi", "🙂é", "user", "x" * 900)
    ]
    chats = [rng.choices(turn_pool, k=size) for size in (1, 8, 9, 16, 150)]
    for _ in range(120):
        base_chat = rng.choice(chats)
        chats.append(
            base_chat[: rng.randint(1, len(base_chat))]
            + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 3, 9]))
        )
    chats += [chats[2]] * 60
    return dict(
        zip(
            [*rng.sample(range(-9000, 9000), len(chats) - 2), -(2**63), 2**63 - 1],
            chats,
        )
    )


def to_turn_rows(chats):
    return [
        (conv_id, 1000 * n - 7, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    ("block_turns", "limits"), [(8, {}), (1, {}), (3, LOW_THRESHOLD_CONF)]
)
def test_nodes_match_brute_force_for_any_block_size(spark, table, block_turns, limits):
    chats = make_branching_chats(block_turns)
    with settings_in_force(spark, limits):
        report_df = build_prefix_trie(
            table(to_turn_rows(chats)[::-1], TURN_SCHEMA), block_turns=block_turns
        ).report()
        assert rows_of(report_df) == brute_force(chats)


def test_ids_link_nodes_to_parents_and_conversations_to_terminal_nodes(table):
    chats = make_branching_chats(11)
    trie = build_prefix_trie(table(to_turn_rows(chats), TURN_SCHEMA), block_turns=4)
    nodes = {bytes(row.node_id): row for row in trie.nodes.collect()}
    assert len(nodes) == trie.nodes.count()

    def get_prefix(node_id):
        return chats[nodes[bytes(node_id)].conv_id][: nodes[bytes(node_id)].depth]

    assert all(
        get_prefix(row.parent_id) == get_prefix(node_id)[:-1]
        for node_id, row in nodes.items()
        if row.depth
    )
    assert (
        sum(row.n_ends for row in nodes.values()) == trie.endings.count() == len(chats)
    )
    for ending in trie.endings.collect():
        chat, lower_id_chats = chats[ending.conv_id], [
            turns for conv_id, turns in chats.items() if conv_id < ending.conv_id
        ]
        shared_turns = sum(
            any(other[:depth] == chat[:depth] for other in lower_id_chats)
            for depth in range(1, len(chat) + 1)
        )
        assert get_prefix(ending.node_id) == chat
        assert (ending.shared_turns, ending.shared_tokens) == (
            shared_turns,
            sum(len(text) for _, text in chat[:shared_turns]),
        )


def test_handles_nulls_duplicates_empty_conversations_and_column_collisions(table):
    rows = [
        (2, None, None, None),
        (2, -5, "a", "bc"),
        (2, -5, "a", "bc"),
        (None, 0, "a", "lost"),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "ab", "c"),
        (4, 0, "", None),
        (4, 9, "a", "bc"),
        (5, 0, "a", "y" * 2_000_000),
    ]
    turns_df = table(
        [(*row, 1, 2, 3) for row in rows],
        f"{TURN_SCHEMA}, value int, count int, depth int",
    )
    chats = {
        1: [],
        2: [("", ""), ("a", "bc"), ("a", "bc")],
        3: [("", ""), ("ab", "c")],
        4: [("", ""), ("a", "bc")],
    }
    chats |= {5: [("a", "y" * 2_000_000)], 10: []}
    trie = build_prefix_trie(
        turns_df, table([(1,), (10,), (10,), (2,), (None,)], "conv_id long")
    )
    assert rows_of(trie.report()) == brute_force(chats)


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(table):
    rows = [
        ("x", 0, "user", "a", 5),
        ("x", 0, "user", "b", 5),
        ("y", 7, "user", "b", 5),
        ("y", 7, "user", "a", 5),
    ]
    turns_df = table(rows, "conv_id string, turn int, role string, text string, n int")
    trie = build_prefix_trie(turns_df, tokens=F.col("n"))
    assert rows_of(trie.nodes, "depth", "conv_id", "n_convs", "saved_tokens") == [
        (0, "x", 2, 10),
        (1, "x", 2, 10),
        (2, "x", 2, 5),
    ]


def test_empty_input_returns_no_nodes(table):
    assert build_prefix_trie(table([], TURN_SCHEMA)).report().count() == 0
