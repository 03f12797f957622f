"""Convert each conversation into one training example per participant, with that participant as the assistant."""

import re
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    explode,
    floor,
    get,
    isnotnull,
    lead,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wagemill.llm import tasks
from wagemill.llm.bpe import ByteBpe
from wagemill.llm.tokens import ID_BYTES, pack_ids
from wagemill.operators.frames import broadcast_if_small, computed_once

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
PART_TURNS = 512
PART_BYTES = 2**21
# Per-message overhead added to the text size, so that a part with many empty messages is still bounded.
_MESSAGE_BYTES = 1024

_DIALOGUE_KEYS = ["conversation", "numbered"]
_PART_KEYS = [*_DIALOGUE_KEYS, "part"]
# Matches the ChatML delimiters around a message: the start marker, the role header line and the end marker.
_MARKER_PATTERN = re.compile(rf"({re.escape(START)})(.*\n)?|({re.escape(END)})")


def _assign_message_parts(
    metadata: DataFrame, system_speaker: str, part_turns: int, part_bytes: int
) -> DataFrame:
    """Compute each message's `own_part` and the `last_part` that needs it as context."""
    sort_cols = ("key.turn", "speaker", "key.digest")
    window = Window.partitionBy(*_DIALOGUE_KEYS)
    is_system = col("speaker") == system_speaker
    preceding = window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
    n_turns = count("*").over(preceding)
    n_bytes = coalesce(F.sum("bytes").over(preceding), lit(0))
    metadata = metadata.withColumn(
        "bounds_passed", floor(n_turns / part_turns) + floor(n_bytes / part_bytes)
    )
    metadata = metadata.withColumn(
        "own_part", dense_rank().over(window.orderBy("bounds_passed")) - 1
    )
    reply_part = lead("own_part").over(
        Window.partitionBy(*_DIALOGUE_KEYS, is_system).orderBy(*sort_cols)
    )
    last_part = when(is_system, F.max("own_part").over(window)).otherwise(
        coalesce(reply_part, "own_part")
    )
    return metadata.select(
        *_DIALOGUE_KEYS, "key", "own_part", last_part.alias("last_part")
    )


def _split_into_parts(
    df: DataFrame, system_speaker: str, part_turns: int, part_bytes: int
) -> DataFrame:
    """Assign each message a `part`, and add copies flagged `repeated` to later parts that need it as context."""
    df = df.withColumn("numbered", isnotnull("turn"))
    size = octet_length("text").cast("bigint") + _MESSAGE_BYTES
    too_long = (count("*") > part_turns) | (F.sum(size) > part_bytes)
    long_keys = broadcast_if_small(
        df.groupBy(*_DIALOGUE_KEYS).agg(too_long.alias("too_long")).filter("too_long")
    )
    short_df = df.join(long_keys, _DIALOGUE_KEYS, "left_anti")
    short_df = short_df.withColumns(
        {"part": lit(0).cast("bigint"), "repeated": lit(False)}
    )

    # Compute split points from metadata only, so a long conversation's full text is never shuffled to a single task.
    key = struct("turn", xxhash64("speaker", "text").alias("digest"))
    long_df = df.join(long_keys, _DIALOGUE_KEYS, "left_semi").withColumn("key", key)
    metadata = long_df.groupBy(*_DIALOGUE_KEYS, "key", "speaker").agg(
        F.max(size).alias("bytes")
    )
    long_df = long_df.join(
        _assign_message_parts(metadata, system_speaker, part_turns, part_bytes),
        [*_DIALOGUE_KEYS, "key"],
    )
    long_df = long_df.withColumn("part", explode(sequence("own_part", "last_part")))
    return short_df.unionByName(
        long_df.withColumn("repeated", col("part") > col("own_part")).select(
            *short_df.columns
        )
    )


def _escape_markers(text: Column) -> Column:
    """Escape any text that could be parsed as a ChatML marker."""
    return replace(text, lit("<|im_"), lit("< |im_"))


def _render_header(message: Column) -> Column:
    name = regexp_replace(_escape_markers(message["name"]), r"\s", "_")
    return concat(lit(START), concat_ws(" name=", message["role"], name), lit("\n"))


def _render_body(message: Column) -> Column:
    return concat(_escape_markers(message["content"]), lit(END))


def _render_messages(messages: Column) -> Column:
    return array_join(
        transform(
            messages, lambda m: concat(_render_header(m), _render_body(m), lit("\n"))
        ),
        "",
    )


def _loss_spans(messages: Column, offset: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["position"] + length(_render_header(message))
        end = start + length(_render_body(message))
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(
            message["role"] == "assistant", array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(
        offset.cast("bigint").alias("position"), empty_spans.alias("spans")
    )
    return aggregate(messages, initial_state, accumulate_spans)["spans"]


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    part_turns: int = PART_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    Returns `conv_id`, `speaker`, `first_turn`, `part`, `messages` (`role`, `name`, `content`), the preceding `context`,
    the ChatML `text` of both, and `loss_spans`: the code point ranges of the speaker's content in `messages`, each
    including its end marker. `system_speaker` keeps the system role and is never the assistant. Markers inside a
    message are escaped by inserting a space.

    A conversation within `part_turns` messages and `part_bytes` forms one part with no context, regardless of turn
    numbering. Longer ones are split into parts that each stay within those limits, excluding the context and the last
    message's bytes. Ordered by `first_turn` and `part`, their `messages` contain every message exactly once,
    untruncated. The `context` of a later part repeats all earlier system messages and the most recent non-system
    message, and is excluded from the loss.

    Null text is treated as empty, a null speaker becomes `unknown`, and rows with a null conversation id form one
    conversation. Messages with a null turn are output separately with a null `first_turn`. Ties on turn are broken by
    speaker and text, and identical rows are deduplicated. Other columns are ignored. Empty input and conversations
    with only system messages produce no rows.
    """
    # Wrap keys in structs to make the joins null-safe.
    df = turns.select(
        struct(tasks.column(conversation_col).alias("conv_id")).alias("conversation"),
        tasks.column(turn_col).cast("bigint").alias("turn"),
        coalesce(tasks.column(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce(tasks.column(text_col), lit("")).alias("text"),
    )
    speakers = (
        df.filter(col("speaker") != system_speaker)
        .selectExpr("conversation", "speaker AS participant")
        .distinct()
    )
    df = _split_into_parts(df, system_speaker, part_turns, part_bytes)
    # Union participants into each part as separate rows to avoid shuffling the message text for a join.
    participant_rows = df.select(*_PART_KEYS).distinct().join(speakers, "conversation")
    message_rows = df.select(
        *_PART_KEYS, struct("turn", "speaker", "text", "repeated").alias("line")
    )
    parts = message_rows.unionByName(
        participant_rows, allowMissingColumns=True
    ).groupBy(*_PART_KEYS)
    parts = parts.agg(
        sort_array(collect_set("line")).alias("lines"),
        collect_set("participant").alias("roster"),
    )

    def to_message(turn: Column) -> Column:
        name = turn["speaker"]
        role = (
            when(name == system_speaker, "system")
            .when(name == col("speaker"), "assistant")
            .otherwise("user")
        )
        return struct(
            role.alias("role"),
            when(role == "user", name).alias("name"),
            turn["text"].alias("content"),
        )

    new_turns = F.filter("lines", lambda t: ~t["repeated"])
    context_turns = F.filter("lines", lambda t: t["repeated"])
    examples = parts.withColumn("speaker", explode("roster")).select(
        "conversation.conv_id",
        "speaker",
        get(new_turns, 0)["turn"].alias("first_turn"),
        "part",
        transform(new_turns, to_message).alias("messages"),
        transform(context_turns, to_message).alias("context"),
    )
    context = _render_messages(col("context"))
    messages = col("messages")
    text = concat(context, _render_messages(messages))
    loss_spans = _loss_spans(messages, length(context))
    return computed_once(examples).withColumns({"text": text, "loss_spans": loss_spans})


def with_token_masks(examples: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add packed `token_ids`, a `loss_mask` with one byte per token, and its sum `n_trained` to rendered examples.

    The two markers take the first ids after the vocabulary. Tokens never cross a message or loss span boundary, so a
    message has the same ids in every perspective and its encoding is cached across the rows of a chunk.
    """
    bpe_bc = examples.sparkSession.sparkContext.broadcast(tokenizer)
    marker_ids = {
        START: pack_ids([tokenizer.size]),
        END: pack_ids([tokenizer.size + 1]),
    }
    text_idx = examples.columns.index("text")
    spans_idx = examples.columns.index("loss_spans")

    def tokenize(
        encode: Callable[[str], bytes], text: str, spans: list[dict]
    ) -> tuple[bytes, bytes, int]:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        segments = (
            filter(None, _MARKER_PATTERN.split(text[start:end]))
            for start, end in zip(bounds, bounds[1:])
        )
        encoded_segments = [b"".join(map(encode, segment)) for segment in segments]
        mask = b"".join(
            bytes([i % 2]) * (len(ids) // ID_BYTES)
            for i, ids in enumerate(encoded_segments)
        )
        return b"".join(encoded_segments), mask, mask.count(1)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in tasks.iter_text_chunks(batches, text_idx):
            encode = cache(
                lambda piece: marker_ids.get(piece) or bpe_bc.value.encode(piece)
            )
            texts = chunk.column(text_idx).to_pylist()
            spans = chunk.column(spans_idx).to_pylist()
            yield *chunk.columns, *zip(*map(partial(tokenize, encode), texts, spans))

    schema = tasks.build_output_schema(
        examples, "token_ids binary, loss_mask binary, n_trained bigint"
    )
    return tasks.restore_column_names(
        tasks.map_batches(tasks.numbered(examples), schema, encode_batches),
        examples.columns,
    )
