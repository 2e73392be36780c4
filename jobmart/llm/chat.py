"""Format conversations by incrementally rendering a black-box chat template.

The template is rendered on the first turn, then the first two, and so on; the suffix added at each step is that turn's
span. If an output does not start with the previous one, the template rewrites history. This is flagged in the result,
and the turn texts are located in the final output instead.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from jobmart.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from jobmart.llm.tasks import map_column
from jobmart.llm.words import null_to_empty
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.operators.ordering import sum_preceding
from jobmart.session import enable_pickle_by_value
from jobmart.sources.scratch import materialize

TURNS_PER_PART = 512
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Range partitioning collects a sample of the keys, so limit the key to a text prefix of this length.
_RANGE_CHARS = 128
_PARTS_AT_ONCE, _DIGESTS_AT_ONCE = 64, 1000
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_FORMATTED_SCHEMA = {
    "formatted": pa.string(),
    "turn_spans": _SPANS_TYPE,
    "loss_spans": _SPANS_TYPE,
    "rewrites_history": pa.bool_(),
}
_PARSED_SCHEMA = {
    "n_turns": pa.int64(),
    "said": pa.string(),
    "loss_chars": pa.int64(),
    "learnt": pa.string(),
}
_DIGEST_SCHEMA = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "rewrites_history": pa.bool_(),
}

Span = tuple[int, int]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learnt_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each output row has ``conv_id``, a zero-based ``part_no``, ``n_parts``, the ``formatted`` text, ``turn_spans``,
    ``loss_spans`` (the texts of ``learnt_role``) and ``rewrites_history``. Span offsets are in code points. Long
    conversations are split every ``turns_per_part`` turns, regardless of turn numbering. Parts are rendered
    independently across tasks, which bounds their size without dropping turns.

    Turns are sorted by number (nulls last), then by role and text; duplicate rows count as separate turns. A null role
    or text is treated as empty. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    content_cols = [null_to_empty(name).alias(name) for name in Turn._fields]
    valid_df = turns_df.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *content_cols
    ).dropna(subset="conv_id")
    long_conv_filter = KeyBloomFilter(
        valid_df.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .select("conv_id")
    )
    single_part_df = long_conv_filter.misses(valid_df, "conv_id").withColumns(
        {"copies": lit(1), "part_no": lit(0), "n_parts": lit(1)}
    )
    assigned_df = single_part_df.unionByName(
        _split_into_parts(long_conv_filter.hits(valid_df, "conv_id"), turns_per_part)
    )

    sorted_turns = sort_array(
        collect_list(struct(*_TURN_SORT_COLUMNS, "copies"))
    ).alias("turns")
    parts_df = (
        assigned_df.repartition("conv_id", "part_no")
        .groupBy("conv_id", "part_no", "n_parts")
        .agg(sorted_turns)
    )
    return map_column(
        parts_df,
        "turns",
        _FORMATTED_SCHEMA,
        lambda: partial(_format_batch, template, learnt_role),
        200,
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute digests of the stored examples per ``conv_id``, for validation against the source data.

    ``turns_sha256`` hashes the role and text, each followed by a line feed, of all ``n_turns`` parsed turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Parts are parsed in parallel, but
    hashing is sequential, so the text of a multi-part conversation is streamed through one task in order. For
    single-part conversations, only the digests are shuffled.
    """
    schema = pa.schema(
        [
            *to_arrow_schema(formatted.select("conv_id").schema),
            *pa.schema(_DIGEST_SCHEMA),
        ]
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _PARTS_AT_ONCE)
            for batch in batches
            for offset in range(0, len(batch), _PARTS_AT_ONCE)
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        digests = (
            _digest_conversation(key, group)
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_AT_ONCE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    length = F.length("formatted").alias("formatted_chars")
    example = struct("formatted", "loss_spans")
    examples_df = formatted.select(
        "conv_id",
        "part_no",
        "n_parts",
        "rewrites_history",
        length,
        example.alias("example"),
    )
    parsed_df = map_column(
        examples_df,
        "example",
        _PARSED_SCHEMA,
        lambda: partial(_parse_batch, template),
        200,
    )
    is_single_part = col("n_parts") == 1
    digest_cols = {
        name: when(is_single_part, sha2(name, 256)).otherwise(col(name))
        for name in ("said", "learnt")
    }
    sorted_df = (
        parsed_df.withColumns(digest_cols)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part_no")
    )
    enable_pickle_by_value()
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(schema))


def locate_turns(
    template: ChatTemplate, turns: Sequence[Turn]
) -> tuple[str, list[Span], list[Span], bool]:
    """Return the rendered text, the turn spans, the text spans, and whether the template rewrote history.

    If history was rewritten, each turn span ends where its text ends, and text dropped by the template gets an empty
    span.
    """
    rendered, turn_spans, text_spans = "", [], []
    for count in range(1, len(turns) + 1):
        previous = rendered
        rendered = template.render(turns[:count])
        if not rendered.startswith(previous):
            return *_locate_turns_in_final_render(template, turns), True
        turn_spans.append((len(previous), len(rendered)))
        text_spans.append(
            _find_text_span(template, turns[:count], count - 1, rendered)
            or (len(rendered), len(rendered))
        )
    return rendered, turn_spans, text_spans, False


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per distinct turn and ``part_no``, with the turn's ``copies`` in that part and ``n_parts``."""
    first_rank = col("first")
    end_rank = col("first") + col("copies")
    part_numbers = sequence(
        floor(first_rank / turns_per_part), floor((end_rank - 1) / turns_per_part)
    )
    part_start = col("part_no") * turns_per_part
    copies = least(end_rank, part_start + turns_per_part) - greatest(
        first_rank, part_start
    )
    n_parts = ceil(col("n_turns") / turns_per_part)
    assigned_df = _rank_turns(turns_df).withColumn("part_no", explode(part_numbers))
    return assigned_df.select(
        *turns_df.columns, copies.alias("copies"), "part_no", n_parts.alias("n_parts")
    )


def _rank_turns(turns_df: DataFrame) -> DataFrame:
    """Return distinct turns with their ``copies``, zero-based ``first`` rank and the conversation's ``n_turns``.

    Range partitioning splits each conversation into slices, so the conversation-wide window only processes one
    subtotal per slice.
    """
    distinct_df = turns_df.groupBy(*turns_df.columns).agg(F.count("*").alias("copies"))
    partitioned_df = distinct_df.repartitionByRange(
        "conv_id", *_TURN_SORT_COLUMNS[:-1], substring("text", 1, _RANGE_CHARS)
    )
    sliced_df = materialize(partitioned_df.withColumn("slice", spark_partition_id()))
    slice_counts_df = sliced_df.groupBy("conv_id", "slice").agg(
        F.sum("copies").alias("copies")
    )
    offsets_df = slice_counts_df.select(
        "conv_id",
        "slice",
        sum_preceding("copies", ["conv_id"], ["slice"]).alias("start"),
        F.sum("copies").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    first_rank = col("start") + sum_preceding(
        "copies", ["conv_id", "slice"], _TURN_SORT_COLUMNS
    )
    return sliced_df.join(offsets_df, ["conv_id", "slice"]).withColumn(
        "first", first_rank
    )


def _locate_turns_in_final_render(
    template: ChatTemplate, turns: Sequence[Turn]
) -> tuple[str, list[Span], list[Span]]:
    rendered = template.render(turns)
    ends = [0]
    text_spans = []
    for turn_idx in range(len(turns)):
        text_spans.append(
            _find_text_span(template, turns, turn_idx, rendered) or (ends[-1], ends[-1])
        )
        ends.append(max(ends[-1], text_spans[-1][1]))
    return rendered, list(zip(ends, [*ends[1:-1], len(rendered)])), text_spans


def _find_text_span(
    template: ChatTemplate, turns: Sequence[Turn], turn_idx: int, rendered: str
) -> Span | None:
    """Locate a turn's text by rendering a placeholder for it, since searching for the text could match a marker."""
    placeholder = "\ue000\ue001"
    while placeholder in rendered:
        placeholder += placeholder[1:]
    with_placeholder = template.render(
        [
            *turns[:turn_idx],
            turns[turn_idx]._replace(text=placeholder),
            *turns[turn_idx + 1 :],
        ]
    )
    start = with_placeholder.find(placeholder)
    suffix_len = len(with_placeholder) - start - len(placeholder)
    return (
        (start, len(rendered) - suffix_len)
        if 0 <= start <= len(rendered) - suffix_len
        else None
    )


def _format_batch(
    template: ChatTemplate, learnt_role: str, parts: pa.ListArray
) -> list:
    return list(
        zip(*[_format_part(template, learnt_role, part) for part in parts.to_pylist()])
    )


def _format_part(
    template: ChatTemplate, learnt_role: str, part: list[dict]
) -> tuple[str, list[Span], list[Span], bool]:
    raw_turns = [turn for turn in part for _ in range(turn["copies"])]
    escaped_turns = [
        Turn(template.escape(turn["role"]), template.escape(turn["text"]))
        for turn in raw_turns
    ]
    rendered, turn_spans, text_spans, rewrites_history = locate_turns(
        template, escaped_turns
    )
    return (
        rendered,
        turn_spans,
        [
            span
            for span, turn in zip(text_spans, raw_turns)
            if turn["role"] == learnt_role
        ],
        rewrites_history,
    )


def _parse_batch(template: ChatTemplate, examples: pa.StructArray) -> list:
    return list(
        zip(*[_parse_example(template, **example) for example in examples.to_pylist()])
    )


def _parse_example(
    template: ChatTemplate, formatted: str, loss_spans: list[dict]
) -> tuple[int, str, int, str]:
    turns = template.parse(formatted)
    transcript = "".join(
        f"{template.unescape(role)}\n{template.unescape(text)}\n"
        for role, text in turns
    )
    loss_text = "".join(
        template.unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )
    return len(turns), transcript, len(loss_text), loss_text


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> tuple:
    """Build the digest row for one conversation. Single-part conversations arrive already hashed."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        if part["n_parts"] == 1:
            return itemgetter(
                "conv_id", *_PARSED_SCHEMA, "formatted_chars", "rewrites_history"
            )(part)
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["learnt"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
