"""Format conversations as training windows within a token budget, using only Spark built-ins.

Each turn is rendered in ChatML: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline. Roles are URL-encoded. In the text, ``<|`` is escaped by inserting a backslash between the
two characters, and sequences that already look escaped get one more. This prevents marker
injection and is fully reversible.
"""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from tastemesh.llm.text import count_matches, let, prefix_sums, text_of, total
from tastemesh.operators.groups import with_window_columns
from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.scratch import materialize, measure_size

START, END = "<|im_start|>", "<|im_end|>"

_TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"
_TEMPLATE_TOKENS = 5
_BLOCKS_COMPOSED_AT_ONCE = 64


@dataclass(frozen=True)
class WindowSettings:
    """Settings for splitting conversations into training windows.

    Attributes:
        budget: Maximum tokens per window, including the template, system turn and history.
        history_tokens: Maximum tokens from earlier turns that a window repeats as context.
        history_turns: Maximum number of earlier turns that a window repeats.
        block_turns: Turns of a long conversation processed per task. Does not affect the output.
        learn_end: Whether the loss mask includes the end marker of an assistant turn.
    """

    budget: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    block_turns: int = 512
    learn_end: bool = False

    def __post_init__(self):
        if min(self.budget, self.block_turns) < 1:
            raise ValueError("The budget and the turns of a block must be positive.")
        if min(self.history_tokens, self.history_turns) < 0:
            raise ValueError("The history can't be negative.")

    @property
    def reach(self) -> int:
        """Strict upper bound on the number of turns in a window."""
        return self.budget // _TEMPLATE_TOKENS + 2


def format_chats(
    turns_df: DataFrame,
    settings: WindowSettings = WindowSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split conversations into windows of whole turns, using each assistant turn as a target once.

    A leading system turn is prepended to every window of its conversation. Turns are never split:
    one that doesn't fit alongside the system turn gets its own window, flagged ``over_budget``.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` (nulls last),
    then role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Empty input returns no windows.

    Args:
        turns_df: DataFrame with ``conv_id, turn, role, text``. Other columns are ignored. Ids are
            scanned several times, and the texts of conversations longer than a block twice.
        settings: Token budget and history limits.
        tokens: Token count of each text. By default, each word or punctuation mark counts as one.

    Returns:
        A DataFrame with ``conv_id``, ``first_turn`` (1-based position of the first new turn),
        ``n_turns``, ``n_repeated`` (leading turns repeated from earlier windows), ``n_tokens``,
        ``over_budget``, ``text`` and ``loss_spans`` (``start, end`` of each new assistant text).
    """
    settings = replace(settings, block_turns=max(settings.block_turns, settings.reach))
    normalized_df = _normalize_turns(
        turns_df, count_matches(text_of(), _TOKEN_PATTERN) if tokens is None else tokens
    )
    blocks_df = _build_turn_blocks(normalized_df, normalized_df, settings)
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = normalized_df.withColumn("key", struct("conv_id"))
    long_convs_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > settings.block_turns)
    )
    if measure_size(long_convs_df).rows:
        long_blocks_df = _build_turn_blocks(
            lookup_join(keyed_df, long_convs_df, ["key"], "left_semi"),
            normalized_df,
            settings,
        )
        max_turns = long_convs_df.select(F.max("count")).first()[0]
        entries_df = _compute_entry_offsets(
            long_blocks_df.select("key", _block_exit_offsets()),
            max_turns / settings.block_turns,
        )
        blocks_df = lookup_join(
            blocks_df, entries_df, ["key"], "left", even_keys=True
        ).fillna({"entry": 0})
    else:
        blocks_df = blocks_df.withColumn("entry", lit(0))
    windows_df = blocks_df.select("conv_id", inline(_block_windows()))
    n_tokens = total(col("turns.tokens"))
    return windows_df.select(
        "conv_id",
        get("turns", "n_repeated").position.alias("first_turn"),
        size("turns").alias("n_turns"),
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > settings.budget).alias("over_budget"),
        array_join("turns.written", "").alias("text"),
        _loss_spans(settings).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted: Column) -> Column:
        parts = split(substr(formatted, lit(len(START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, re.escape(END) + "\n"), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a window's loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(text, span.start + 1, span.end - span.start))

    return transform(loss_spans, extract_span)


def escape(text: Column) -> Column:
    """Escape ``<|`` so that the text cannot contain a ChatML marker."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to recover the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _normalize_turns(turns_df: DataFrame, tokens: Column) -> DataFrame:
    return turns_df.select(
        "conv_id",
        "turn",
        text_of("role").alias("role"),
        text_of().alias("text"),
        (greatest(tokens.cast("long"), lit(0)) + _TEMPLATE_TOKENS).alias("tokens"),
    )


def _build_turn_blocks(
    turns_df: DataFrame, source_df: DataFrame, settings: WindowSettings
) -> DataFrame:
    """Group turns into bounded blocks. A window belongs to the block that owns its first new turn.

    ``talk`` holds the block's own turns from ``begin`` to ``end``, plus the history and lookahead
    turns that its windows may include. ``spans`` holds the candidate window starting at each owned
    turn. Hot keys are detected from ``source_df``, which must be a superset of ``turns_df``.
    """
    order_by = [asc_nulls_last("turn"), "role", "text"]
    numbered_df = with_window_columns(
        turns_df, ["conv_id"], {"length": count("*")}, order_by, source=source_df
    )

    def get_block_index(position: Column) -> Column:
        return floor((position - 1) / settings.block_turns)

    position = col("position")
    is_system_prompt = (position == 1) & (col("role") == "system")
    needed_until = least(
        "length", when(~is_system_prompt, position + settings.history_turns)
    )
    formatted = concat(
        lit(START), url_encode("role"), lit("\n"), escape(col("text")), lit(END + "\n")
    )
    turn = struct(
        position,
        is_system_prompt.alias("opens"),
        "role",
        "tokens",
        formatted.alias("written"),
    )
    needed_from = greatest(position - settings.reach, lit(1))
    block = explode(
        sequence(get_block_index(needed_from), get_block_index(needed_until))
    )
    grouped_df = (
        numbered_df.select("conv_id", block.alias("block"), turn.alias("turn"))
        .groupBy("conv_id", "block")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )

    def count_turns_before(block: Column) -> Column:
        last_position = block * settings.block_turns
        return size(
            F.filter("turns", lambda t: ~t.opens & (t.position <= last_position))
        )

    # Keep conv_id alongside the struct key so that Spark retains the partitioning information.
    blocks_df = grouped_df.select(
        "conv_id",
        struct("conv_id", "block").alias("key"),
        F.filter("turns", lambda t: t.opens).alias("system"),
        F.filter("turns", lambda t: ~t.opens).alias("talk"),
        count_turns_before(col("block")).alias("begin"),
        count_turns_before(col("block") + 1).alias("end"),
    )
    available_tokens = settings.budget - total(col("system.tokens"))
    with_sums_df = blocks_df.withColumns(
        {"room": available_tokens, "sums": prefix_sums(col("talk.tokens"))}
    )
    return with_sums_df.withColumn("spans", _window_spans(settings))


def _window_spans(settings: WindowSettings) -> Column:
    """Compute ``first`` and ``stop`` window bounds with each owned turn as the first ``new`` turn.

    ``stop`` is found by binary search over the prefix sums. A conversation with only a system turn
    gets an empty span.
    """
    sums = col("sums")
    available_tokens = col("room")
    strides = lit([2**power for power in reversed(range(settings.reach.bit_length()))])

    def compute_span(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = sums[first_new] - sums[start] <= settings.history_tokens
            return history_fits & (
                get(sums, first_new + 1) - sums[start] <= available_tokens
            )

        def build_span_from(start: Column) -> Column:
            def extend(stop: Column, stride: Column) -> Column:
                candidate = least(stop.cast("long") + stride, size("talk")).cast("int")
                return when(
                    sums[candidate] - sums[start] <= available_tokens, candidate
                ).otherwise(stop)

            stop = aggregate(strides, least(first_new + 1, size("talk")), extend)
            return struct(
                start.alias("first"), first_new.alias("new"), stop.alias("stop")
            )

        starts = sequence(
            greatest(first_new - settings.history_turns, lit(0)), first_new
        )
        return let(
            coalesce(array_min(F.filter(starts, fits_budget)), first_new),
            build_span_from,
        )

    return transform(sequence("begin", greatest("begin", col("end") - 1)), compute_span)


def _block_exit_offsets() -> Column:
    """Map each possible entry offset (turns consumed by an earlier window) to the next block's."""
    sums = col("sums")
    begin = col("begin")
    end = col("end")

    def advance(index: Column, span: Column) -> Column:
        return when(span.new == index, span.stop).otherwise(index)

    def is_reachable(index: Column) -> Column:
        return (index == begin) | (sums[index] - sums[begin] <= col("room"))

    entry_indices = F.filter(sequence(begin, end), is_reachable)
    return transform(
        entry_indices, lambda index: aggregate("spans", index, advance) - end
    ).alias("exits")


def _compute_entry_offsets(exits_df: DataFrame, n_blocks: float) -> DataFrame:
    """Compute each block's ``entry``: the number of its turns consumed by the preceding window.

    The first block's offset is 0, and later offsets follow by applying the ``exits`` lookup tables
    of all preceding blocks. This runs as a parallel prefix scan, composing tables up a tree and
    propagating offsets back down, so no task has to process a whole conversation.
    """

    def apply_exits(exit_tables: Column, entry: Column) -> Column:
        return aggregate(exit_tables, entry, lambda offset, table: table[offset])

    def compute_child_entry(child: Column, index: Column) -> Column:
        entry = apply_exits(F.slice(exit_tables, 1, index), col("entry"))
        return struct(child.key.alias("key"), entry.alias("entry"))

    parent_key = expr(
        f"struct(key.conv_id, key.block div {_BLOCKS_COMPOSED_AT_ONCE} AS block)"
    )
    children = sort_array(collect_list(struct("key", "exits"))).alias("children")
    parents_df = exits_df.groupBy(parent_key.alias("key")).agg(children)
    exit_tables = col("children.exits")
    if n_blocks > _BLOCKS_COMPOSED_AT_ONCE:
        parents_df = materialize(parents_df)
        composed = transform(
            exit_tables[0], lambda _, entry: apply_exits(exit_tables, entry)
        ).alias("exits")
        parent_entries_df = _compute_entry_offsets(
            parents_df.select("key", composed), n_blocks / _BLOCKS_COMPOSED_AT_ONCE
        )
        parents_df = lookup_join(parents_df, parent_entries_df, ["key"], even_keys=True)
    else:
        parents_df = parents_df.withColumn("entry", lit(0))
    return parents_df.select(inline(transform("children", compute_child_entry)))


def _block_windows() -> Column:
    """Build a block's windows by chaining consecutive spans, starting at its entry offset."""
    system_turns = col("system")
    entry_index = col("begin") + col("entry")

    def append_if_next(selected: Column, span: Column) -> Column:
        next_index = coalesce(try_element_at(selected, lit(-1)).stop, entry_index)
        return when(span.new == next_index, concat(selected, array(span))).otherwise(
            selected
        )

    def build_window(span: Column) -> Column:
        turns = concat(
            system_turns, F.slice("talk", span.first + 1, span.stop - span.first)
        )
        is_first = (col("key.block") == 0) & (span.new == 0)
        n_repeated = when(is_first, 0).otherwise(
            size(system_turns) + span.new - span.first
        )
        return struct(turns.alias("turns"), n_repeated.alias("n_repeated"))

    return transform(
        aggregate("spans", F.slice("spans", 1, 0), append_if_next), build_window
    )


def _loss_spans(settings: WindowSettings) -> Column:
    prefix_length = len(f"{START}assistant\n")
    suffix_length = len("\n" if settings.learn_end else END + "\n")

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + prefix_length
            end = offsets[index + 1] - suffix_length
            is_target = (turn.role == "assistant") & (index >= col("n_repeated"))
            return when(is_target, struct(start.alias("start"), end.alias("end")))

        return array_compact(transform("turns", build_span))

    return let(prefix_sums(transform("turns.written", length)), build_spans)
