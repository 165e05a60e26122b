"""Edits that make a conversation well-formed, modelled as a lattice for the auction algorithm.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
turn pairs. The lattice has one layer per turn, and its state tracks the last speaker. Each turn is
encoded as a single *role code*: the first letter of its role, in upper case if it is truncated.
"""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat_ws

from understudy.llm.auction import Arc, Auction, merge
from understudy.llm.tasks import arrow_schema

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATION_COST = 5
ROLES = {"u": "user", "a": "assistant"}

# Special role codes: an unknown role, a turn that must be deleted, and the end of a conversation.
OTHER, UNUSABLE, END = "o", "x", "$"

# A conversation starts in SILENCE, and its END layer transitions back to that state.
SILENCE, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_TRANSITIONS = {
    SILENCE: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}

_LAYER_TYPE = "array<struct<entry: int, exit: int, cost: long>>"
_EDITS_TYPE = "array<struct<edit: string, cost: long, source: int, role: string>>"

# (operation code, cost, role assigned to the turn or None)
Edit = tuple[str, int, str | None]


def _insertion_options(state: int) -> Iterator[tuple[list[Edit], int]]:
    """Yield the edits and next state for zero to two insertions. Beyond that, the states repeat."""
    edits: list[Edit] = []
    for _ in range(3):
        yield edits, state
        (role_code,) = _TRANSITIONS[state].keys() & ROLES
        edits = [*edits, ("I", EDIT_COSTS["I"], ROLES[role_code])]
        state = _TRANSITIONS[state][role_code]


def _turn_edit_options(state: int, role_code: str) -> Iterator[tuple[list[Edit], int]]:
    """Yield each valid edit of a single turn, with the resulting state."""
    if role_code == END:
        if state in (SILENCE, AFTER_ASSISTANT):
            yield [], SILENCE
        return
    yield [("D", EDIT_COSTS["D"], None)], state
    truncation_penalty = TRUNCATION_COST * role_code.isupper()
    for expected_code, next_state in _TRANSITIONS[state].items():
        if expected_code == role_code.lower():
            yield [("K", EDIT_COSTS["K"] + truncation_penalty, None)], next_state
        elif expected_code in ROLES and role_code != UNUSABLE:
            yield [
                ("R", EDIT_COSTS["R"] + truncation_penalty, ROLES[expected_code])
            ], next_state


def _min_cost_transitions(role_code: str) -> list[tuple[list[Edit], Arc]]:
    """Return the minimum-cost edits for each pair of states in a layer, in lexicographic order."""
    best: dict[tuple[int, int], tuple[int, list[Edit]]] = {}
    for start_state in STATES:
        for insertions, state in _insertion_options(start_state):
            for turn_edits, end_state in _turn_edit_options(state, role_code):
                candidate = (
                    sum(cost for _, cost, _ in insertions + turn_edits),
                    insertions + turn_edits,
                )
                best[start_state, end_state] = min(
                    candidate, best.get((start_state, end_state), candidate)
                )
    return sorted(
        (edits, Arc(*endpoints, cost)) for endpoints, (cost, edits) in best.items()
    )


_TRANSITIONS_BY_MARK = {
    code: _min_cost_transitions(code)
    for code in (*"suaSUA", OTHER, OTHER.upper(), UNUSABLE, END)
}
_LAYERS_BY_MARK = {
    code: [arc for _, arc in transitions]
    for code, transitions in _TRANSITIONS_BY_MARK.items()
}


def find_min_cost_edits(
    role_codes: str, start_state: int = SILENCE, end_state: int = SILENCE
) -> list[dict[str, Any]]:
    """Return the minimum-cost edits, breaking ties lexicographically. ``source`` is the turn index."""
    arc_indices = Auction(
        [_LAYERS_BY_MARK[code] for code in role_codes], len(STATES), end_state
    ).trace(start_state)
    return [
        {
            "edit": edit,
            "cost": cost,
            "source": None if edit == "I" else turn_index,
            "role": role,
        }
        for turn_index, (code, arc_index) in enumerate(zip(role_codes, arc_indices))
        for edit, cost, role in _TRANSITIONS_BY_MARK[code][arc_index][0]
    ]


def min_cost_edits_column(
    role_codes_col: str, start_state_col: str, end_state_col: str
) -> Column:
    """Apply :func:`find_min_cost_edits` to columns, once per distinct input since most repeat."""
    edits_type = _arrow_type(_EDITS_TYPE)

    @arrow_udf(_EDITS_TYPE)
    def solve(inputs: pa.Array) -> pa.Array:
        encoded = inputs.dictionary_encode()
        distinct_inputs = (value.split(" ") for value in encoded.dictionary.to_pylist())
        solutions = [
            find_min_cost_edits(codes, int(start), int(end))
            for codes, start, end in distinct_inputs
        ]
        return pa.array(solutions, edits_type).take(encoded.indices)

    return solve(concat_ws(" ", role_codes_col, start_state_col, end_state_col))


def merged_layer_column(role_codes_col: str) -> Column:
    """Build the lattice for each row's role codes and merge it into a single layer."""
    layer_type = _arrow_type(_LAYER_TYPE)

    @arrow_udf(_LAYER_TYPE)
    def build_merged_layer(values: pa.Array) -> pa.Array:
        lattices = (
            [_LAYERS_BY_MARK[code] for code in codes] for codes in values.to_pylist()
        )
        return pa.array([merge(layers, len(STATES)) for layers in lattices], layer_type)

    return build_merged_layer(role_codes_col)


def merged(layers_col: str) -> Column:
    """Merge each row's list of layers into a single layer."""
    layer_type = _arrow_type(_LAYER_TYPE)

    @arrow_udf(_LAYER_TYPE)
    def merge_layers(values: pa.Array) -> pa.Array:
        return pa.array(
            [merge(lattice, len(STATES)) for lattice in _parse_lattices(values)],
            layer_type,
        )

    return merge_layers(layers_col)


def shortest_path_arcs_column(
    layers_col: str, start_state_col: str, end_state_col: str
) -> Column:
    """Return the first shortest path through each row's list of layers, as one arc per layer."""
    layer_type = _arrow_type(_LAYER_TYPE)

    @arrow_udf(_LAYER_TYPE)
    def trace(
        values: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        paths = []
        for lattice, start, end in zip(
            _parse_lattices(values), start_states.to_pylist(), end_states.to_pylist()
        ):
            arc_indices = Auction(lattice, len(STATES), end).trace(start)
            paths.append(
                [layer[arc_index] for layer, arc_index in zip(lattice, arc_indices)]
            )
        return pa.array(paths, layer_type)

    return trace(layers_col, start_state_col, end_state_col)


def _parse_lattices(values: pa.Array) -> Iterator[list[list[Arc]]]:
    return (
        [[Arc(**arc) for arc in layer] for layer in value.as_py()] for value in values
    )


def _arrow_type(ddl_type: str) -> pa.DataType:
    return arrow_schema(f"value {ddl_type}").field(0).type
