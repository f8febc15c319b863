"""Repair conversation structure with minimum-cost edits and record an audit trail.

A valid conversation is either empty or has an optional system turn followed by complete
user-assistant exchanges. Roles are matched by their first letter. A turn can be kept (K), assigned
another role (R) or deleted (D), and an empty turn can be inserted (I). Cost ties are broken by the
ASCII order of the audit string.

Each turn is encoded as a symbol for its role and fault. Only these symbols are sent to the Python
solver, where all conversations in a batch share one grammar. Long conversations are split into
segments whose transfer matrices are computed in separate tasks; those matrices then become the
symbols of a much shorter sequence.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from filmloom.functions.base import bind_once, with_costly
from filmloom.llm.grammar_paths import NO_PATH, SolvedGrammar
from filmloom.scaling.batches import bounded_slices
from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import largest, add_row_numbers
from filmloom.sources.scratch import materialize, materialize_and_count

SEGMENT_TURNS = 1_024
FAULTS = ("blank", "duplicate", "truncated")
_TOTAL_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SYMBOLS_PER_GRAMMAR = 200_000
_SEGMENT_KEY = ["conv", "segment"]

_NUM_STATES = 4
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(_NUM_STATES)
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Symbol encoding: one per role initial ("?" for unknown roles), a truncated variant of each, one
# for turns that must be deleted, and an end-of-conversation marker that resets to the start state.
_ROLE_INITIALS = "?sua"
_UNUSABLE_SYMBOL = 2 * len(_ROLE_INITIALS)
_END_SYMBOL = _UNUSABLE_SYMBOL + 1


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type, plus the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"No cost may be negative, and inserting must cost something: {self}"
            )


def _enumerate_edit_options(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, list[dict]]]:
    """Yield ``(next_state, edits)`` for each way to consume a symbol after optional insertions."""

    def with_edit(edit: str, cost: int, role: str | None = None) -> list[dict]:
        return [*insertions, {"edit": edit, "cost": cost, "role": role}]

    insertions, (is_truncated, role_index) = [], divmod(symbol, len(_ROLE_INITIALS))
    penalty = costs.truncated * is_truncated
    # Try at most two insertions: a third would return to the state reached after the first.
    for _ in range(3):
        expected_role = "assistant" if state == _AFTER_USER else "user"
        if symbol < _UNUSABLE_SYMBOL:
            if (state, _ROLE_INITIALS[role_index]) in _TRANSITIONS:
                yield _TRANSITIONS[state, _ROLE_INITIALS[role_index]], with_edit(
                    "K", penalty
                )
            yield _TRANSITIONS[state, expected_role[0]], with_edit(
                "R", costs.rerole + penalty, expected_role
            )
        if symbol != _END_SYMBOL:
            yield state, with_edit("D", costs.delete)
        elif state in (_START, _AFTER_ASSISTANT):
            yield _START, insertions
        insertions, state = (
            with_edit("I", costs.insert, expected_role),
            _TRANSITIONS[state, expected_role[0]],
        )


class _RepairAutomaton:
    """Weighted automaton that finds minimum-cost edit paths over sequences.

    The cheapest edits are precomputed for every symbol and pair of states. A sequence is an array
    of either symbols or the flattened transfer matrices of other sequences.
    """

    def __init__(self, costs: EditCosts):
        def sort_key(edits: list[dict] | None) -> tuple[int, str]:
            if edits is None:
                return NO_PATH, ""
            return sum(step["cost"] for step in edits), "".join(
                step["edit"] for step in edits
            )

        self._edits = [
            [[None] * _NUM_STATES for _ in range(_NUM_STATES)]
            for _ in range(_END_SYMBOL + 1)
        ]
        self._terminals = np.zeros(
            (_END_SYMBOL + 1, 2, _NUM_STATES, _NUM_STATES), np.int64
        )
        for symbol, from_state in product(range(_END_SYMBOL + 1), range(_NUM_STATES)):
            best_edits = self._edits[symbol][from_state]
            for to_state, edits in _enumerate_edit_options(symbol, from_state, costs):
                best_edits[to_state] = min(best_edits[to_state], edits, key=sort_key)
            total_costs, audits = zip(*map(sort_key, best_edits))
            self._terminals[symbol, :, from_state] = (
                total_costs,
                np.argsort(audits).argsort(),
            )

    def _solved(self, sequences: pa.Array) -> Iterator[tuple[slice, SolvedGrammar]]:
        lengths = sequences.value_lengths().to_numpy()
        for chunk in bounded_slices(lengths, _SYMBOLS_PER_GRAMMAR):
            items = sequences[chunk].flatten()
            if pa.types.is_integer(items.type):
                symbols = items.to_numpy()
                terminals = self._terminals
            else:
                transfers = (
                    items.flatten().to_numpy().reshape(-1, 2, _NUM_STATES, _NUM_STATES)
                )
                terminals, symbols = np.unique(transfers, axis=0, return_inverse=True)
            yield chunk, SolvedGrammar(symbols.ravel(), lengths[chunk], terminals)

    def transfer(self, sequence: Column | str) -> Column:
        """Return the flattened transfer matrix of an entire sequence."""

        @F.arrow_udf("array<bigint>")
        def compute_transfers(sequences: pa.Array) -> pa.Array:
            root_transfers = [
                grammar.transfers[grammar.roots]
                for _, grammar in self._solved(sequences)
            ]
            return pa.array(
                list(np.concatenate(root_transfers).reshape(len(sequences), -1))
            )

        return compute_transfers(sequence)

    def path(self, sequence: Column | str, endpoints: Column | str) -> Column:
        """Return the states ``before`` and ``after`` each item on the minimum-cost path.

        ``endpoints`` holds the start and end states of the sequence.
        """

        @F.arrow_udf("array<struct<before: bigint, after: bigint>>")
        def find_min_cost_paths(sequences: pa.Array, endpoints: pa.Array) -> pa.Array:
            start_states, end_states = (
                states.to_numpy().astype(np.int64) for states in endpoints.flatten()
            )
            grammars = self._solved(sequences)
            states = np.hstack(
                [
                    grammar.unfold(start_states[chunk], end_states[chunk])
                    for chunk, grammar in grammars
                ]
            )
            offsets = np.append(0, sequences.value_lengths().to_numpy().cumsum())
            transitions = pa.StructArray.from_arrays(list(states), ["before", "after"])
            return pa.ListArray.from_arrays(offsets, transitions)

        return find_min_cost_paths(sequence, endpoints)

    def edits(self, symbol: Column, transition: Column) -> Column:
        """Look up the cheapest edits for a symbol and state transition."""
        schema = "array<array<array<array<struct<edit: string, cost: bigint, role: string>>>>>"
        edit_table = F.from_json(F.lit(json.dumps(self._edits)), schema)
        return edit_table[symbol][transition["before"]][transition["after"]]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _default_end_states() -> Column:
    start = F.lit(_START).cast("bigint")
    return _named_struct(before=start, after=start)


def _annotate_turns(turns: Column, boundary_turn: Column) -> Column:
    """Annotate each turn with its ``fault``, preceding ``gap`` and ``illegal`` transition flag.

    ``boundary_turn`` is the last turn of the previous segment, or null if there is none.
    """

    def role_initial(turn: Column) -> Column:
        return F.substring(turn["role"], 1, 1)

    def annotate(dedup_keys: Column, turn: Column, index: Column) -> Column:
        prev_turn = F.when(index == 0, boundary_turn).otherwise(F.get(turns, index - 1))
        text = turn["text"]
        is_duplicate = F.array_position(dedup_keys, dedup_keys[index]) <= index
        fault = (
            F.when(text.isNull() | ~text.rlike(r"\S"), "blank")
            .when(turn["repeated"] | is_duplicate, "duplicate")
            .when(~text.rlike(r"[.!?]\s*+\z"), "truncated")
        )
        gap = F.greatest(F.try_subtract(turn["turn"], prev_turn["turn"]) - 1, F.lit(0))
        is_valid_transition = F.concat_ws(
            "", role_initial(prev_turn), role_initial(turn)
        ).isin("su", "ua", "au")
        role_index = F.array_position(
            F.lit(list(_ROLE_INITIALS[1:])), role_initial(turn)
        )
        return _named_struct(
            **{name: turn[name] for name in ("turn", "role", "text")},
            initial=F.zeroifnull(role_index),
            fault=fault,
            gap=gap,
            illegal=prev_turn.isNotNull() & ~is_valid_transition,
        )

    dedup_keys = F.transform(
        turns, lambda turn: _named_struct(role=turn["role"], text=turn["text"])
    )
    return bind_once(
        dedup_keys,
        lambda keys: F.transform(turns, lambda turn, i: annotate(keys, turn, i)),
    )


def _turn_struct() -> Column:
    return F.struct("turn", "role", "text", "repeated")


def _with_symbols(
    segments: DataFrame, boundary_turn: Column, is_last: Column
) -> DataFrame:
    """Annotate each segment's ``turns`` and encode them as ``symbols``."""

    def encode_turn(turn: Column) -> Column:
        return (
            F.when(turn["fault"].isNull(), turn["initial"])
            .when(turn["fault"] == "truncated", turn["initial"] + len(_ROLE_INITIALS))
            .otherwise(_UNUSABLE_SYMBOL)
        )

    annotated = with_costly(
        segments, "turns", _annotate_turns(F.col("turns"), boundary_turn)
    )
    symbols = F.transform("turns", encode_turn)
    terminated_symbols = F.when(
        is_last, F.array_append(symbols, _END_SYMBOL)
    ).otherwise(symbols)
    return annotated.withColumn("symbols", terminated_symbols.cast("array<tinyint>"))


def _collect_segment_turns(df: DataFrame, *extra_keys: str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(_turn_struct())).alias("turns")
    return df.groupBy(*_SEGMENT_KEY, *extra_keys).agg(sorted_turns)


def _segment_short_conversations(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""
    segments = _collect_segment_turns(
        df.withColumns({"segment": F.lit(0), "repeated": F.lit(False)})
    )
    return _with_symbols(segments, F.lit(None), F.lit(True)).withColumn(
        "ends", _default_end_states()
    )


def _segment_long_conversations(df: DataFrame, segment_size: int) -> DataFrame:
    """Split conversations into segments of ``segment_size`` turns using a distributed sort.

    Duplicate turns are detected across all segments of a conversation.
    """
    row_number = F.col("number")
    df = add_row_numbers(df, ["conv", "turn", "role", "text", "origin"], "number")
    df = df.withColumn(
        "said", F.struct("conv", "role", F.sha2("text", 256).alias("digest"))
    )
    agg_exprs = F.min(row_number).alias("first"), F.count("*").alias("count")
    duplicates = materialize(df.groupBy("said").agg(*agg_exprs).where("count > 1"))
    conv_ranges = materialize(df.groupBy("conv").agg(*agg_exprs))

    df = lookup(df, duplicates, ["said"], "left", ["number"], "count")
    df = df.withColumn("repeated", row_number > F.coalesce("first", row_number)).drop(
        "first", "count"
    )
    df = lookup(df, conv_ranges, ["conv"], "inner", ["number"], "count").withColumns(
        {
            "segment": F.expr(f"(number - first) div {segment_size}"),
            "last_segment": F.expr(f"(count - 1) div {segment_size}"),
        }
    )
    boundary_turns = df.where(
        (row_number - F.col("first") + 1) % segment_size == 0
    ).select(
        "conv",
        (F.col("segment") + 1).alias("segment"),
        _turn_struct().alias("previous"),
    )
    segments = _collect_segment_turns(df, "last_segment").join(
        boundary_turns, _SEGMENT_KEY, "left"
    )
    is_last = F.col("segment") == F.col("last_segment")
    return materialize(
        _with_symbols(segments, F.col("previous"), is_last).drop("previous")
    )


def _resolve_segment_end_states(
    sequences: DataFrame, max_segments: int, fan_in: int, automaton: _RepairAutomaton
) -> DataFrame:
    """Compute the start and end states (``ends``) of each materialised sequence.

    Each conversation has at most ``max_segments`` sequences. Groups of ``fan_in`` are recursively
    merged into parent sequences until one remains per conversation.
    """
    if max_segments == 1:
        return sequences.select(*_SEGMENT_KEY, _default_end_states().alias("ends"))
    indexed_transfer = _named_struct(
        place=F.col("segment"), transfer=automaton.transfer("symbols")
    )
    parents = materialize(
        sequences.select(
            "conv",
            F.expr(f"segment div {fan_in}").alias("segment"),
            indexed_transfer.alias("part"),
        )
        .groupBy(_SEGMENT_KEY)
        .agg(F.sort_array(F.collect_list("part"))["transfer"].alias("symbols"))
    )
    resolved = parents.join(
        _resolve_segment_end_states(
            parents, -(-max_segments // fan_in), fan_in, automaton
        ),
        _SEGMENT_KEY,
    )
    transitions = F.posexplode_outer(automaton.path("symbols", "ends")).alias(
        "place", "ends"
    )
    child_segment = (F.col("segment") * fan_in + F.col("place")).alias("segment")
    return resolved.select(*_SEGMENT_KEY, transitions).select(
        "conv", child_segment, "ends"
    )


def _with_edit_steps(segments: DataFrame, automaton: _RepairAutomaton) -> DataFrame:
    """Compute each segment's edit ``steps`` and its counts of gaps and illegal transitions."""

    def build_step(turn: Column, edit: Column) -> Column:
        source_turn = F.when(edit["edit"] != "I", turn)
        return _named_struct(
            edit=edit["edit"],
            cost=edit["cost"],
            turn=source_turn["turn"],
            fault=source_turn["fault"],
            old_role=source_turn["role"],
            role=F.when(edit["edit"] == "K", turn["role"]).otherwise(edit["role"]),
            text=F.when(edit["edit"] == "I", "").otherwise(turn["text"]),
        )

    def expand_transition(transition: Column, index: Column) -> Column:
        edits = automaton.edits(F.col("symbols")[index], transition)
        return F.transform(edits, lambda edit: build_step(F.get("turns", index), edit))

    with_paths = segments.withColumn("path", automaton.path("symbols", "ends"))
    return with_paths.select(
        F.col("conv.conv_id"),
        F.col("segment").cast("bigint"),
        F.flatten(F.transform("path", expand_transition)).alias("steps"),
        _try_sum(F.col("turns.gap")).alias("gaps"),
        _try_sum(F.col("turns.illegal").cast("array<int>")).alias("illegal"),
    )


def _try_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )


def _retained_steps() -> Column:
    return F.filter("steps", lambda step: step["edit"] != "D")


def _summarize_segments(segments: DataFrame) -> DataFrame:
    def count_faults(fault: str) -> Column:
        return F.size(
            F.filter("steps.fault", lambda step_fault: step_fault == fault)
        ).cast("bigint")

    lines = F.transform(
        _retained_steps(), lambda step: F.concat_ws(":", step["role"], step["text"])
    )
    totals = {fault: count_faults(fault) for fault in FAULTS} | {
        "cost": _try_sum(F.col("steps.cost"))
    }
    return segments.withColumns(totals).select(
        "conv_id",
        *_TOTAL_COLUMNS,
        F.array_join("steps.edit", "").alias("audit"),
        F.array_join(lines, "\n").alias("transcript"),
        "segment",
    )


def _merge_segment_summaries(summaries: DataFrame, template_df: DataFrame) -> DataFrame:
    """Aggregate segment summaries into one row per conversation, with ``template_df``'s schema.

    SHA-256 digests cannot be merged, so each conversation's segments are hashed sequentially.
    """
    schema = template_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, segments in groupby(rows, lambda row: row["conv_id"]):
            totals, audits, digest, separator = (
                dict.fromkeys(_TOTAL_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for segment in segments:
                totals = {name: total + segment[name] for name, total in totals.items()}
                audits.append(segment["audit"])
                if segment["transcript"]:
                    digest.update(separator.encode() + segment["transcript"])
                    separator = "\n"
            merged_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **merged_fields}], arrow_schema
            )

    binary_df = summaries.withColumn("transcript", F.col("transcript").cast("binary"))
    sorted_df = binary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(merge_partition, schema)


@dataclass(frozen=True)
class Repairs:
    """Repair results, with one row per ``short`` conversation and per segment of a ``long`` one."""

    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_turns: int = SEGMENT_TURNS,
    ) -> "Repairs":
        """Compute the minimum-cost repair of each conversation in ``turns``.

        The input has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.
        Rows are ordered by turn, role and text, with nulls first. A row's fault is the first match
        among ``blank`` (null or only ASCII whitespace), ``duplicate`` (same role and text as an
        earlier row, including exact duplicate rows) and ``truncated`` (not ending in ``.``, ``!``
        or ``?``). Blank and duplicate rows are always deleted. Rows with a null or unknown role
        are assigned a new role or deleted.

        Rows with a null ``conv_id`` form a single conversation. Texts can have any length, and
        empty input produces empty results. ``segment_turns`` caps the number of turns per segment
        and does not affect the repairs.
        """
        if segment_turns < 2:
            raise ValueError("A segment must hold at least two turns")
        automaton = _RepairAutomaton(costs)
        df = turns.select(
            F.struct("conv_id").alias("conv"),
            F.col("turn").cast("bigint"),
            *(F.col(name).cast("string") for name in ("role", "text")),
        )
        long_conv_sizes = (
            df.groupBy("conv").count().where(F.col("count") > segment_turns)
        )
        long_conv_sizes, num_long_convs = materialize_and_count(long_conv_sizes)
        if not num_long_convs:
            return cls(
                _with_edit_steps(_segment_short_conversations(df), automaton), None
            )

        # The source partition ID is the only thing that distinguishes exact duplicate rows.
        df = df.withColumn("origin", F.spark_partition_id())
        short_df, long_df = (
            lookup(df, long_conv_sizes, ["conv"], how, ["origin"], "count")
            for how in ("left_anti", "left_semi")
        )
        segments = _segment_long_conversations(long_df, segment_turns)
        max_turns = largest(long_conv_sizes, "count")
        endpoints = _resolve_segment_end_states(
            segments, -(-max_turns // segment_turns), segment_turns, automaton
        )
        return cls(
            _with_edit_steps(_segment_short_conversations(short_df), automaton),
            materialize(
                _with_edit_steps(segments.join(endpoints, _SEGMENT_KEY), automaton)
            ),
        )

    def edits(self) -> DataFrame:
        """Return one row per edit; ``segment`` and ``place`` give the order within a ``conv_id``.

        Each row has the ``edit`` and its ``cost``; the source row's ``turn``, ``fault`` and
        ``old_role`` (null for insertions); the new ``role`` (null for deletions); and the ``text``.
        """
        segments = self.short if self.long is None else self.short.union(self.long)
        steps = F.posexplode_outer("steps").alias("place", "step")
        key_cols = "conv_id", "segment"
        return segments.select(*key_cols, steps).select(*key_cols, "place", "step.*")

    def conversations(self) -> DataFrame:
        """Return the repaired turns, renumbered from 0 within each conversation."""
        segments = self.short.withColumn("offset", F.lit(0).cast("bigint"))
        if self.long is not None:
            num_turns = F.size(_retained_steps())
            long_df = self.long.withColumn("conv", F.struct("conv_id"))
            offset = (
                F.sum(num_turns).over(Window.partitionBy("conv").orderBy("segment"))
                - num_turns
            )
            with_offsets = long_df.join(
                long_df.select(*_SEGMENT_KEY, offset.alias("offset")), _SEGMENT_KEY
            )
            segments = segments.union(with_offsets[segments.columns])
        steps = F.posexplode_outer(_retained_steps()).alias("place", "step")
        turn = (F.col("offset") + F.col("place")).alias("turn")
        exploded = segments.select("conv_id", "offset", steps).dropna(subset="place")
        return exploded.select("conv_id", turn, "step.role", "step.text")

    def report(self) -> DataFrame:
        """Return one row per conversation summarising the faults found and the edits applied.

        ``gaps`` counts missing turn numbers, ``illegal`` counts role transitions other than
        system-user, user-assistant and assistant-user, and each fault type has its own count.
        ``cost`` is the total edit cost and ``audit`` is the sequence of edit codes.
        ``repaired_sha256`` is the hash of the repaired transcript's ``role:text`` lines.
        """
        digest = F.sha2("transcript", 256).alias("repaired_sha256")
        report = _summarize_segments(self.short).select(
            "conv_id", *_TOTAL_COLUMNS, "audit", digest
        )
        if self.long is None:
            return report
        return report.union(
            _merge_segment_summaries(_summarize_segments(self.long), report)
        )
