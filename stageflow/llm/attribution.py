"""Token counts per field or section.

Tokenizing sections separately produces different tokens from those a model will see. Instead, each full text
is tokenized once, the tokens' character spans are interval-joined to its sections, and a rule allocates the
tokens that cross a boundary. Both sides of the join come from the same row, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from stageflow.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges
from stageflow.llm.corpus import (
    select_id_and_text,
    map_batches,
    chunk_batches,
    read_table,
    sanitize_text,
)
from stageflow.llm.tokens import Encoder, read_tokenizer

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")
_SCHEMA = (
    "doc_id bigint, section int, name string, start bigint, end bigint,"
    " n_tokens double, crossing_tokens bigint, document_tokens bigint"
)


def with_line_sections(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and one section per line, including its trailing newline."""
    lines = regexp_extract_all("text", lit(r"[^\n]*+\n|[^\n]++"), 0)
    return select_id_and_text(documents).withColumn(
        "sections", transform(lines, lambda line: _section_struct("line", line))
    )


def with_field_sections(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, ``fields`` concatenated as ``text``, and one section per field with its trailing separator."""
    parts = [concat(sanitize_text(field), lit(separator)) for field in fields[:-1]] + [
        sanitize_text(fields[-1])
    ]
    sections = array(*map(_section_struct, fields, parts))
    return records.select(
        "doc_id", concat(*parts).alias("text"), sections.alias("sections")
    )


def attribute_tokens(
    documents: DataFrame, rule: str = "majority", tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per section with its ``start`` and ``end`` in code points and its allocated ``n_tokens``.

    ``sections`` lists a text's consecutive parts as ``(name, length)``. ``rule`` allocates a token that spans
    several sections to the ``first`` or ``last`` one, to the one with the ``majority`` of its characters (the
    earlier on a tie), or to each in ``proportional`` shares. Every overlapped section counts the token in
    ``crossing_tokens``. A document's ``n_tokens`` always sum to its ``document_tokens``.

    Text not covered by the listed sections, or with no sections at all, gets an extra section with a null name.
    Sections are truncated at the end of the text, and null or negative lengths are treated as 0. Null text is
    treated as empty and has no tokens. Each input row is processed independently, even if its id is null or
    duplicated. Other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def attribute_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches):
            encoder = encoder or Encoder(tokenizer_definition)
            yield pa.record_batch(_count_tokens_per_section(chunk, encoder, rule))

    return map_batches(_with_complete_sections(documents), attribute_batches, _SCHEMA)


def run_line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each line of every document."""
    counts = attribute_tokens(
        with_line_sections(read_table(spark, folder, "documents"))
    )
    return counts.withColumn("n_tokens", col("n_tokens").cast("bigint"))


def _section_struct(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), length(text).alias("length"))


def _with_complete_sections(documents: DataFrame) -> DataFrame:
    """Add section ``names`` and ``lengths``, padded so that each text has a section and is fully covered."""
    normalized = select_id_and_text(documents, "sections").selectExpr(
        "doc_id",
        "text",
        "length(text) AS characters",
        "nvl(transform(sections, part -> string(part.name)), array()) AS names",
        "nvl(transform(sections, part -> greatest(bigint(part.length), 0L)), array()) AS lengths",
    )
    needs_padding = "size(lengths) = 0 OR aggregate(lengths, 0L, (total, part) -> total + part) < characters"
    return normalized.withColumns(
        {
            "names": expr(f"if({needs_padding}, concat(names, array(NULL)), names)"),
            "lengths": expr(
                f"if({needs_padding}, concat(lengths, array(bigint(characters))), lengths)"
            ),
        }
    )


def _count_tokens_per_section(
    chunk: pa.RecordBatch, encoder: Encoder, rule: str
) -> dict:
    text_lengths = chunk["characters"].to_numpy()
    section_counts = chunk["lengths"].value_lengths().to_numpy()
    section_offsets = sizes_to_offsets(section_counts)
    doc_indices = offsets_to_row_indices(section_offsets)
    boundaries = sizes_to_offsets(chunk["lengths"].flatten().to_numpy())
    starts, ends = (
        np.minimum(
            positions - boundaries[section_offsets[doc_indices]],
            text_lengths[doc_indices],
        )
        for positions in (boundaries[:-1], boundaries[1:])
    )

    # Use positions in the concatenated texts so that a single interval join covers the whole chunk.
    text_offsets = sizes_to_offsets(text_lengths)
    spans, token_offsets = encoder.spans(chunk["text"])
    spans = spans + text_offsets[offsets_to_row_indices(token_offsets), None]
    token_counts, crossing_counts = _allocate_tokens(
        spans,
        starts + text_offsets[doc_indices],
        ends + text_offsets[doc_indices],
        rule,
    )
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "section": concat_ranges(0, section_counts).astype(np.int32),
        "name": chunk["names"].flatten(),
        "start": starts,
        "end": ends,
        "n_tokens": token_counts,
        "crossing_tokens": crossing_counts,
        "document_tokens": np.diff(token_offsets)[doc_indices],
    }


def _allocate_tokens(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and its count of boundary-crossing tokens."""
    first_section = np.searchsorted(
        ends, np.minimum(spans[:, 0], spans[:, 1] - 1), "right"
    )
    last_section = np.searchsorted(ends, spans[:, 1], "left")
    is_crossing = first_section < last_section
    section_counts = (last_section - first_section + 1)[is_crossing]
    offsets = sizes_to_offsets(section_counts)
    section = concat_ranges(first_section[is_crossing], section_counts)
    span = np.repeat(spans[is_crossing], section_counts, axis=0)
    overlap = np.minimum(span[:, 1], ends[section]) - np.maximum(
        span[:, 0], starts[section]
    )

    if rule == "proportional":
        weights = overlap / (span[:, 1] - span[:, 0])
    else:
        sort_key = {"first": section, "last": -section, "majority": -overlap}[rule]
        weights = np.zeros(len(section))
        weights[
            np.lexsort((sort_key, offsets_to_row_indices(offsets)))[offsets[:-1]]
        ] = 1
    contained_counts = np.bincount(
        first_section[~is_crossing], minlength=len(starts)
    ).astype(float)
    return contained_counts + np.bincount(section, weights, len(starts)), np.bincount(
        section[overlap > 0], minlength=len(starts)
    )
