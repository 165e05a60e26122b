"""Brute-force reference implementation of conversation repair, used as a test oracle."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

PROPER = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def detect_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def brute_force_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the minimum-cost repair as (cost, edits, turns), breaking ties lexicographically."""
    faults, visited = detect_turn_faults(turns), set()
    queue = [(0, "", 0, [])]
    while True:
        cost, edits, position, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if not BEGUN.fullmatch(role_codes) or (position, role_codes[-1:]) in visited:
            continue
        if position == len(turns) and PROPER.fullmatch(role_codes):
            return cost, edits, repaired
        visited.add((position, role_codes[-1:]))
        steps = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            steps.append((2, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty, text = 5 * bool(faults[position]), turns[position][1]
                steps.append((penalty, "K", 1, [turns[position]]))
                steps += [
                    (1 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, added in steps:
            heapq.heappush(
                queue,
                (cost + edit_cost, edits + edit, position + consumed, repaired + added),
            )


def group_by_conversation(rows) -> dict:
    """Return sorted ``(turn, role, text)`` tuples per conversation; null strings become a space."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in rows:
        conversations[conv_id].append(
            (turn, *(" " if value is None else value for value in fields))
        )
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return conversations


def build_expected_report(conv_id, rows: list[tuple]) -> tuple:
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        detect_turn_faults(turns).count(name)
        for name in ("blank", "duplicate", "truncated")
    ]
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, edits, repaired = brute_force_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        conv_id,
        gaps if gaps < 2**63 else None,
        *fault_counts,
        invalid_transitions,
        cost,
        edits,
        digest,
    )
