"""Test the auction algorithm against path enumeration, and repairs against a brute-force search.

All chat turns are synthetic.
"""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.chats import (
    brute_force_repair,
    group_by_conversation,
    build_expected_report,
)
from tests.support import assert_distributed
from understudy.llm import auction
from understudy.llm.auction import Arc, Auction, merge
from understudy.llm.conversations import repair_conversations
from understudy.llm.turn_edits import END, find_min_cost_edits
from understudy.session import create_local_df

CONFLICTING_COLUMNS = (
    "conv piece pieces place turns marks digest cost audit n `a.b`".split()
)


def create_chat_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def make_malformed_chat(conv_id, length: int, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for turn in range(length):
        role = ["user", "assistant"][turn % 2]
        if rng.random() < 0.3:
            role = rng.choice(
                ["system", "user", "assistant", "tool", "agent", "User", "", None]
            )
        text = rng.choice(
            [f"Line {turn}."] * 5 + [f"cut {turn}", "Yes!\n", "é?\v ", " \t", None]
        )
        turn_number = rng.choice([2 * turn] * 8 + [turn, None])
        rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("seed", range(30))
def test_auction_finds_lexicographically_first_min_cost_path(seed, monkeypatch):
    monkeypatch.setattr(auction, "STAGE_LAYERS", 1 + seed % 6)
    rng = random.Random(seed)
    endpoints = list(product(range(3), repeat=2))
    layers = [
        [Arc(*pair, rng.randint(0, 2)) for pair in rng.sample(endpoints, 5)]
        for _ in range(5)
    ]
    best_paths = {}
    for arc_indices in product(range(5), repeat=5):
        arcs = [layer[index] for layer, index in zip(layers, arc_indices)]
        if all(arc.exit == next_arc.entry for arc, next_arc in pairwise(arcs)):
            path = sum(arc.cost for arc in arcs), list(arc_indices)
            key = arcs[0].entry, arcs[-1].exit
            best_paths[key] = min(path, best_paths.get(key, path))
    for entry, goal in endpoints:
        assert (
            Auction(layers, 3, goal).trace(entry)
            == best_paths.get((entry, goal), (0, None))[1]
        )
    assert merge([merge(layers[:2], 3), merge(layers[2:], 3)], 3) == merge(layers, 3)


def test_min_cost_edits_match_brute_force_for_all_short_conversations():
    for turn_codes in (
        codes for length in range(5) for codes in product("suaoSUAx", repeat=length)
    ):
        turns = [
            (code.lower(), "" if code == "x" else f"{position}{'.' * code.islower()}")
            for position, code in enumerate(turn_codes)
        ]
        edits = find_min_cost_edits("".join(turn_codes) + END)
        actual = sum(edit["cost"] for edit in edits), "".join(
            edit["edit"] for edit in edits
        )
        assert actual == brute_force_repair(turns)[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello!"),
        (1, 5, "user", "And th"),
        (2, 0, "system", "Be kind."),
        (2, 1, "assistant", "Sure."),
        (2, 2, "user", "Why?"),
        (2, 3, "assistant", " "),
    ]
    repair = repair_conversations(create_chat_df(spark, rows))
    assert [row[:-1] for row in sorted(repair.report().collect())] == [
        (1, 2, 0, 1, 1, 3, 5, "KKDRD"),
        (2, 0, 1, 0, 0, 1, 4, "KRRD"),
    ]
    assert sorted(repair.turns().filter("conv_id = 1").collect()) == [
        (1, 0, "K", 0, "system", "Be brief."),
        (1, 1, "K", 1, "user", "Hi."),
        (1, 2, "R", 4, "assistant", "Hello!"),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("piece_turns", [5, 64])
def test_chunked_repair_matches_brute_force_on_long_and_edge_case_chats(
    spark, piece_turns
):
    rows = [row for i in range(120) for row in make_malformed_chat(i, 1 + i % 12, i)]
    rows += make_malformed_chat(500, 400, 500) + make_malformed_chat(None, 70, 501)
    rows += [(502, 1, "user", "Again.")] * 130
    rows += [
        (503, turn, "user", "word " * 200_000 + "end.")
        for turn in (-(2**63), 2**63 - 1)
    ]
    rows += [(504, i, "ua"[(i + (i > 9)) % 2], f"Turn {i}.") for i in range(25)]
    repair = repair_conversations(create_chat_df(spark, rows), piece_turns)

    chats = group_by_conversation(rows)
    expected = Counter(
        build_expected_report(conv_id, turns) for conv_id, turns in chats.items()
    )
    assert Counter(map(tuple, repair.report().collect())) == expected
    assert_distributed(repair.report())
    repaired = group_by_conversation(repair.turns().drop("edit", "turn").collect())
    for conv_id, turns in chats.items():
        expected_turns = brute_force_repair([row[1:] for row in turns])[2]
        assert [row[1:] for row in repaired[conv_id]] == expected_turns


def test_empty_input(spark):
    repair = repair_conversations(create_chat_df(spark, []))
    assert not repair.report().collect() and not repair.turns().collect()
