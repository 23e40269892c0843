"""Build training examples from multi-party dialogues by rotating the assistant role, using only DataFrame operations.

Each participant becomes the assistant in turn. The others appear as named users, and only the assistant's messages
contribute to the loss. Examples are rendered in ChatML format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    floor,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from meterflow.llm.corpus import stage, text_or_empty
from meterflow.operators.joins import join_dimension

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    part_turns: int | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Render each full dialogue once per participant, from rows of ``conv_id``, ``turn``, a speaker and ``text``.

    Returns ``conv_id``, ``part``, ``section``, ``participant``, the ``messages`` with ``role``, ``name`` and
    ``content``, a ``loss_mask`` with one flag per message, the rendered ``text``, its ``loss_spans`` and ``n_context``.
    Each loss span gives the zero-based code point offsets of one target message, including its end token.

    Examples with more than ``section_turns`` turns, regardless of turn numbering, are split across rows so that a very
    long dialogue is never collected in a single task. Every participant gets every section, and concatenating a
    participant's sections in order gives the full example. The ``system`` speaker is shared context and gets no
    example. A dialogue with only system turns produces one example with a null participant and no loss targets.

    With ``part_turns``, longer dialogues are instead split into separate examples of that many turns. Each is a single
    section, rendered only for its own speakers. Later parts start with ``n_context`` messages that are excluded from
    the loss: all earlier system turns and the most recent non-system turn.

    Null or blank speakers become ``unknown``, and null text becomes empty. Turns with a null number sort first. Ties
    are broken by speaker and text, and duplicate rows are dropped. A row with a null ``conv_id`` forms its own
    dialogue. Special tokens in text or names are escaped with a space to prevent speakers from injecting turns.
    """
    max_turns = section_turns if part_turns is None else part_turns
    if max_turns < 1:
        raise ValueError("part_turns and section_turns must be positive.")
    speaker = coalesce(
        nullif(trim(col(speaker_col).cast("string")), lit("")), lit(UNKNOWN)
    )
    turn_struct = struct(
        "turn",
        speaker.alias("speaker"),
        _escape_special_tokens(text_or_empty()).alias("content"),
    )
    short_df, long_df = _split_by_length(
        turns_df.select("conv_id", turn_struct.alias("said")), max_turns
    )
    examples_df = _explode_by_speaker(short_df)
    if long_df is not None:
        examples_df = examples_df.unionByName(
            _split_into_sections(long_df)
            if part_turns is None
            else _split_into_parts(long_df)
        )
    messages = col("messages")
    return (
        examples_df.withColumn(
            "messages", transform("dialogue", _to_participant_message)
        )
        .withColumn("loss_mask", transform("dialogue", _is_loss_target))
        .select(
            "conv_id",
            "part",
            "section",
            "participant",
            "messages",
            "loss_mask",
            array_join(transform(messages, _render_message), "").alias("text"),
            _loss_spans(messages, col("loss_mask")).alias("loss_spans"),
            size(F.filter("dialogue", lambda turn: turn["is_context"])).alias(
                "n_context"
            ),
        )
    )


def _split_by_length(
    turns_df: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the turns of short dialogues from those of long ones, if any. ``part`` indexes ``max_turns`` chunks."""
    # Duplicate rows can make a short dialogue count as long. It is deduplicated before ranking, so it stays unsplit.
    counts_df = turns_df.filter(col("conv_id").isNotNull()).groupBy("conv_id").count()
    long_dialogues_df = stage(
        counts_df.filter(col("count") > max_turns), "long-dialogues"
    )
    default_cols = {"part": lit(0).cast("long"), "is_context": lit(False)}
    if long_dialogues_df.isEmpty():
        return turns_df.withColumns(default_cols), None
    turns_df = join_dimension(turns_df, long_dialogues_df, ["conv_id"], "said", "left")
    short_df = (
        turns_df.filter(col("count").isNull()).drop("count").withColumns(default_cols)
    )
    ranked_df = _rank_turns(
        turns_df.filter(col("count").isNotNull()).drop("count").distinct()
    )
    return short_df, ranked_df.withColumns(
        default_cols | {"part": floor(col("rank") / max_turns)}
    ).select(short_df.columns)


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    """Collect distinct turns into a sorted ``dialogue`` array per ``conv_id`` and ``part``."""
    fallback_key = when(col("conv_id").isNull(), xxhash64("said")).alias("stray")
    dialogue = sort_array(
        collect_set(col("said").withField("is_context", col("is_context")))
    )
    return (
        turns_df.groupBy("conv_id", "part", fallback_key)
        .agg(dialogue.alias("dialogue"))
        .drop("stray")
    )


def _explode_by_speaker(turns_df: DataFrame) -> DataFrame:
    """Return each part as a single section, with one row per ``participant`` who speaks in it."""
    non_context_turns = F.filter("dialogue", lambda turn: ~turn["is_context"])
    participants = explode_outer(
        array_remove(array_distinct(non_context_turns["speaker"]), SYSTEM)
    )
    return (
        _collect_turns(turns_df)
        .withColumn("participant", participants)
        .withColumn("section", lit(0).cast("long"))
    )


def _split_into_parts(turns_df: DataFrame) -> DataFrame:
    """Convert chunks of long dialogues to standalone examples, prepending context turns flagged ``is_context``."""
    context_df = _get_context_turns(turns_df.drop("is_context")).withColumn(
        "is_context", lit(True)
    )
    return _explode_by_speaker(turns_df.unionByName(context_df))


def _split_into_sections(turns_df: DataFrame) -> DataFrame:
    """Convert chunks of long dialogues to sections, each repeated for every ``participant`` in the full dialogue."""
    speakers_df = turns_df.select("conv_id", col("said.speaker").alias("participant"))
    participants_df = stage(
        speakers_df.filter(col("participant") != SYSTEM).distinct(), "participants"
    )
    sections_df = (
        _collect_turns(turns_df)
        .withColumnRenamed("part", "section")
        .withColumn("part", lit(0).cast("long"))
    )
    return join_dimension(sections_df, participants_df, ["conv_id"], "section", "left")


def _rank_turns(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` in its dialogue. Only per-partition counts are gathered in one task."""
    position_cols = {
        "run": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = stage(
        turns_df.orderBy("conv_id", "said").withColumns(position_cols), "sorted-turns"
    )
    partition_stats_df = sorted_df.groupBy("conv_id", "run").agg(
        F.min("place").alias("first"), count("*").alias("turns")
    )
    n_prior_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("run")
    ) - col("turns")
    offsets_df = partition_stats_df.select(
        "conv_id", "run", (n_prior_turns - col("first")).alias("shift")
    )
    return sorted_df.join(offsets_df, ["conv_id", "run"]).withColumn(
        "rank", col("place") + col("shift")
    )


def _get_context_turns(turns_df: DataFrame) -> DataFrame:
    """Return the context for each part: all preceding system turns and the last preceding non-system turn."""
    is_system = col("said.speaker") == SYSTEM
    part_window = Window.partitionBy("conv_id").orderBy("part")
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        bool_or(~is_system).alias("is_spoken")
    )
    parts_df = parts_df.withColumn(
        "last", F.max("part").over(Window.partitionBy("conv_id"))
    )
    part_ranges_df = parts_df.filter("is_spoken").withColumn(
        "last", coalesce(lead("part").over(part_window), "last")
    )
    last_turns_df = (
        turns_df.filter(~is_system)
        .groupBy("conv_id", "part")
        .agg(F.max("said").alias("said"))
    )
    join_keys = ["conv_id", "part"]
    context_df = (
        turns_df.filter(is_system)
        .join(parts_df, join_keys)
        .unionByName(last_turns_df.join(part_ranges_df, join_keys))
    )
    target_part = explode(sequence(col("part") + 1, "last")).alias("part")
    return context_df.filter(col("part") < col("last")).select(
        "conv_id", "said", target_part
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("< |im_"))


def _to_participant_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == SYSTEM, SYSTEM)
        .when(speaker == col("participant"), "assistant")
        .otherwise("user")
    )
    return struct(
        role.alias("role"),
        when(role == "user", speaker).alias("name"),
        turn["content"].alias("content"),
    )


def _is_loss_target(turn: Column) -> Column:
    return turn["speaker"].eqNullSafe(col("participant")) & ~turn["is_context"]


def _render_header(message: Column) -> Column:
    name_attr = concat(
        lit(" name="),
        _escape_special_tokens(regexp_replace(message["name"], r"\s", "_")),
    )
    return concat_ws("", lit(OPEN), message["role"], name_attr, lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message["content"], lit(CLOSE + "\n"))


def _loss_spans(messages: Column, loss_mask: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_header(message))
        end = start + length(message["content"]) + len(CLOSE)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_learned"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    flagged_messages = zip_with(
        messages, loss_mask, lambda message, flag: message.withField("is_learned", flag)
    )
    return aggregate(flagged_messages, initial_acc, accumulate_spans)["spans"]
