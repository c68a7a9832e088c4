"""Format conversations for training with a compiled chat template, and audit the formatted output."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsift.cluster import (
    materialize_and_join,
    broadcast_or_salted_join,
    materialize,
)
from fleetsift.llm.chat_template import (
    INSTRUCT,
    ChatFormat,
    Escaper,
    RenderBuffer,
    Turn,
)
from fleetsift.llm.texts import CHUNK_BYTES

_SEGMENT_SCHEMA = "conv_id long, first_turn long, n_turns long, text string, loss_spans array<struct<start: int, end: int>>"
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
# Estimated per-row overhead, excluding string data.
_ROW_BYTES = 100


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    segment_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one text per conversation, with its loss mask.

    Rows are ordered by turn (nulls last), then by role and text. Every row is a turn, including duplicates.
    A null role or text is treated as an empty string, text is never truncated, and rows with a null `conv_id` are
    dropped. Other columns are ignored, and empty input produces no rows.

    A conversation larger than `segment_bytes` is split at turn boundaries, and separate tasks render its segments.
    Concatenating them in `first_turn` order gives exactly the same text as rendering the conversation unsplit.

    Returns `conv_id`, the zero-based index of the segment's `first_turn`, `n_turns`, `text`, `loss_spans` as code
    point offsets into that text, and `is_whole`, which is false for the segments of an oversized conversation.
    """
    render = partial(_render_segments, chat_format.compile(), segment_bytes)
    text_exprs = (
        f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
        for name in ("role", "text")
    )
    rows = turns.where("conv_id is not null").selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *text_exprs
    )
    sizes_df = rows.groupBy("conv_id").agg(
        F.expr(
            f"ceil(sum({_ROW_BYTES}L + octet_length(role) + octet_length(text)) / {segment_bytes}) AS segments"
        ),
        *map(
            F.expr,
            (
                "count(*) AS length",
                "double(min(turn)) AS low",
                "double(max(turn)) AS high",
            ),
        ),
    )
    oversized_df = materialize(sizes_df.where("segments > 1"))

    def render_rows(rows: DataFrame, is_whole: bool) -> DataFrame:
        rows = rows.repartition("conv_id", "earlier").sortWithinPartitions(
            "conv_id", "earlier", F.asc_nulls_last("turn"), "role", "text"
        )
        segments_df = _map_rows(
            rows.select("conv_id", "earlier", "length", "role", "text"),
            render,
            _SEGMENT_SCHEMA,
        )
        return segments_df.withColumn("is_whole", F.lit(is_whole))

    unsplit_df = broadcast_or_salted_join(rows, oversized_df, ["conv_id"], "left_anti")
    segment = F.expr(
        "coalesce(floor((turn - low) / (high - low + 1) * segments), segments)"
    )
    split_df = broadcast_or_salted_join(rows, oversized_df, ["conv_id"]).withColumn(
        "segment", segment
    )
    offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("segment")
    ) - F.col("count")
    offsets_df = (
        split_df.groupBy("conv_id", "segment")
        .count()
        .select("conv_id", "segment", offset.alias("earlier"))
    )
    whole_df = render_rows(
        unsplit_df.selectExpr("*", "0L AS earlier", "bigint(NULL) AS length"),
        is_whole=True,
    )
    return whole_df.union(
        render_rows(
            materialize_and_join(split_df, offsets_df, ["conv_id", "segment"]),
            is_whole=False,
        )
    )


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Compute counts and checksums for formatted conversations, using only their markers and loss mask.

    Returns one row per conversation: `conv_id`, `n_turns`, `turns_sha256` over each turn's role and text (each followed
    by a newline), `loss_chars` and `loss_sha256` of the unescaped text in the loss spans, and `formatted_chars`.
    A digest must be computed sequentially, so the segments of a split conversation stream through one task. Unsplit
    conversations are not shuffled.
    """
    read_turns = chat_format.reader()
    unescape = Escaper(chat_format.controls).unescape

    def compute_digests(segments: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conv_segments in groupby(segments, itemgetter(0)):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in conv_segments:
                serialized_turns = [
                    f"{role}\n{content}\n" for role, content in read_turns(text)
                ]
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update("".join(serialized_turns).encode())
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(serialized_turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    split_df = (
        formatted_df.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    input_dfs = (
        df.select("conv_id", "text", "loss_spans")
        for df in (formatted_df.where("is_whole"), split_df)
    )
    return DataFrame.union(
        *(_map_rows(df, compute_digests, _AUDIT_SCHEMA) for df in input_dfs)
    )


def _render_segments(
    write: Callable[[Turn, RenderBuffer], None],
    segment_bytes: int,
    rows: Iterable[tuple],
) -> Iterator[tuple]:
    for (conv_id, first_turn, total_turns), group in groupby(rows, itemgetter(0, 1, 2)):
        if is_whole := total_turns is None:
            total_turns = len(group := list(group))
        buffer = RenderBuffer()
        for turn_index, (*_, role, text) in enumerate(group, first_turn):
            # Turn numbers may be skewed or duplicated, so a range of them can hold any amount of text.
            if buffer.length > segment_bytes and not is_whole:
                yield conv_id, first_turn, turn_index - first_turn, "".join(
                    buffer.parts
                ), buffer.spans
                first_turn, buffer = turn_index, RenderBuffer()
            write(Turn(role, text, turn_index, total_turns), buffer)
        yield conv_id, first_turn, turn_index + 1 - first_turn, "".join(
            buffer.parts
        ), buffer.spans


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's rows as tuples, transferring them in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if buffer_size > CHUNK_BYTES:
                yield pa.record_batch([*map(list, zip(*buffer))], schema=arrow_schema)
                buffer, buffer_size = [], 0
            buffer.append(row)
            buffer_size += _ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, str)
            )
        if buffer:
            yield pa.record_batch([*map(list, zip(*buffer))], schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)
