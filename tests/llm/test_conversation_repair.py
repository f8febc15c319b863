"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.llm.conversation_repair import FAULTS, EditCosts, Repairs
from filmloom.llm.grammar_paths import SolvedGrammar
from tests.comparing import collect_rows
from tests.llm.made_up import LONG_TEXT

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def nulls_first(row):
    return [(value is not None, value) for value in row]


def classify_faults(rows):
    messages = [row[1:] for row in rows]
    for position, (role, text) in enumerate(messages):
        if not (text or "").strip(WHITESPACE):
            yield "blank"
        elif (role, text) in messages[:position]:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"


def min_cost_repair(rows, costs=EditCosts()):
    """Return the minimum cost, audit string and repaired turns by trying every edit at every position."""
    faults = list(classify_faults(rows))

    @cache
    def solve_suffix(position, last_role, num_inserted):
        candidates = (
            [(0, "", ())] if position == len(rows) and last_role in ("", "a") else []
        )

        def add_candidate(cost, edit, turn, *next_state):
            if (suffix := solve_suffix(*next_state)) and (
                not turn or last_role + turn[0][0][:1] in valid_transitions
            ):
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], turn + suffix[2])
                )

        valid_transitions = ("su", "ua", "au") if last_role else ("s", "u")
        for new_role in ("user", "assistant") if num_inserted < 4 else ():
            add_candidate(
                costs.insert,
                "I",
                ((new_role, ""),),
                position,
                new_role[0],
                num_inserted + 1,
            )
        if position < len(rows):
            add_candidate(costs.delete, "D", (), position + 1, last_role, 0)
        if position < len(rows) and faults[position] in (None, "truncated"):
            (_, role, text), penalty = rows[position], costs.truncated * bool(
                faults[position]
            )
            if role:
                add_candidate(penalty, "K", ((role, text),), position + 1, role[0], 0)
            for new_role in ("user", "assistant"):
                add_candidate(
                    penalty + costs.rerole,
                    "R",
                    ((new_role, text),),
                    position + 1,
                    new_role[0],
                    0,
                )
        return min(candidates, default=None)

    # Fill the cache from the last position backwards to limit recursion depth.
    return [
        solve_suffix(position, "", 0) for position in reversed(range(len(rows) + 1))
    ][-1]


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, *row in sorted(rows, key=nulls_first):
        grouped[conv_id].append(tuple(row))
    return grouped


def brute_force_report(rows, costs=EditCosts()):
    cost, audit, repaired = min_cost_repair(rows, costs)
    turn_numbers = {row[0] for row in rows} - {None}
    fault_counts = Counter(classify_faults(rows))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_initials = [(row[1] or "?")[0] for row in rows]
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps,
        *(fault_counts[name] for name in FAULTS),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def random_turns(seed, sizes):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    endings = ["."] * 6 + ["?\n", "! \x0b", "", ".\xa0"]

    def make_row(conv_id, size):
        text = f"é{rng.randrange(2 * size)}{rng.choice(endings)}"
        text = rng.choice([text] * 12 + [None, "", " \t"])
        return (
            conv_id,
            rng.choice([*range(-1, size + 2), None]),
            rng.choice(roles),
            text,
        )

    return [make_row(conv_id, size) for conv_id, size in sizes for _ in range(size)]


def assert_matches_brute_force(repairs, rows, costs=EditCosts()):
    grouped = group_by_conversation(rows)
    expected_report = {
        (conv_id, *brute_force_report(turns, costs))
        for conv_id, turns in grouped.items()
    }
    assert Counter(map(tuple, repairs.report().collect())) == Counter(expected_report)
    repaired = {
        conv_id: min_cost_repair(turns, costs)[2] for conv_id, turns in grouped.items()
    }
    expected_turns = [
        (conv_id, n, *turn)
        for conv_id, turns in repaired.items()
        for n, turn in enumerate(turns)
    ]
    assert Counter(map(tuple, repairs.conversations().collect())) == Counter(
        expected_turns
    )
    for turns in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))


def test_repair_matches_hand_computed_example(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi!"),
        (1, 5, "user", "And so"),
    ]
    repairs = Repairs.of(table(rows, TURNS_SCHEMA))
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hello?\nassistant:Hi!").hexdigest()
    assert collect_rows(repairs.report()) == [(1, 2, 0, 1, 1, 3, 5, "KKDRD", digest)]
    assert collect_rows(
        repairs.edits(), "place", "edit", "cost", "turn", "fault", "role"
    )[2:] == [
        (2, "D", 2, 1, "duplicate", None),
        (3, "R", 1, 2, None, "assistant"),
        (4, "D", 2, 5, "truncated", None),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=0)]
)
def test_all_short_sequences_get_min_cost_repair_with_lexicographic_tie_break(
    table, costs
):
    turn_templates = [
        *product(("system", "user", "assistant"), ("{}.", "{}")),
        ("x", "{}."),
        ("user", ""),
    ]
    sequences = (
        sequence
        for size in range(1, 5)
        for sequence in product(turn_templates, repeat=size)
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, text) in enumerate(sequence)
    ]
    assert_matches_brute_force(
        Repairs.of(table(rows, TURNS_SCHEMA), costs), rows, costs
    )


@pytest.mark.parametrize("segment_turns", [4, 1_024])
def test_edge_case_and_long_conversations_match_brute_force_for_any_segment_size(
    table, no_broadcasts, segment_turns
):
    sizes = [(None, 9), (100, 130), (101, 16), *((n, 1 + n % 9) for n in range(40))]
    rows = random_turns(0, sizes) + [(102, 0, "user", "Again.")] * 30
    rows += [(103, n, "user", " ") for n in range(9)] + [
        (104, 0, "user", LONG_TEXT + ".")
    ]
    conflicting_columns = dict.fromkeys(
        ["conv", "segment", "turns", "count", "origin", "a.b"], F.lit("mine")
    )
    costs = EditCosts(insert=2)
    repairs = Repairs.of(
        table(rows, TURNS_SCHEMA).withColumns(conflicting_columns), costs, segment_turns
    )
    assert_matches_brute_force(repairs, rows, costs)
    assert repairs.edits().filter("edit != 'I'").count() == len(rows)


def test_empty_input_returns_empty_results(table):
    repairs = Repairs.of(table([], TURNS_SCHEMA))
    assert repairs.report().isEmpty() and repairs.conversations().isEmpty()


def test_grammar_rules_are_deduplicated_across_sequences():
    symbols = np.tile([0, 1], 64 * 500)
    lengths = np.full(500, 128)
    terminals = np.array([[[[3]], [[0]]], [[[4]], [[0]]]])
    grammar = SolvedGrammar(symbols, lengths, terminals)
    assert len(grammar.transfers) - len(terminals) == 7
    assert set(grammar.transfers[grammar.roots, 0].ravel()) == {64 * 7}
