"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

Compact windows generate a candidate source for each passage, which is verified by comparing shingles. A passage is
first compared with the earliest document sharing its min-hashes, so comparisons grow linearly with the number of
duplicates. When a min-hash occurs more than twice, that document may contain only part of the passage and mask a
later one that contains all of it. Unmatched text in these high-frequency (*crowded*) spans goes to ``other_sources``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopadron.llm.compact_windows import (
    Matches,
    find_covered_spans,
    join_windows,
    text_windows,
)
from geopadron.llm.frames import limit_arrow_batches, split_by_keys
from geopadron.llm.other_sources import SourceSearch
from geopadron.llm.passage_runs import PASSAGES_SCHEMA, PassageRule
from geopadron.llm.words import tokenize, hash_shingles, group_offsets, iter_chunks
from geopadron.scaling.joins import skew_join
from geopadron.scaling.lineage import MeasuredDataFrame, materialize_with_metrics
from geopadron.schema import unique_column_name

# Span bounds are rounded outward to multiples of this so that duplicates of a passage share the same source span.
SPAN_STEP = 32

_BYTES_PER_WORD = 6
_PASSAGE_FIELDS = ("doc_id", "first_word", "end_word", "source_id", "similarity")
_CANDIDATE_FIELDS = (
    "doc_id",
    "start",
    "stop",
    "source_id",
    "source_start",
    "source_stop",
    "shift",
)


def find_repeats(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, first_word, end_word, source_id, similarity) for passages also found in a lower-id document.

    Word positions are zero-based and end-exclusive, and passages may overlap. ASCII case, whitespace and repeats
    within a document are ignored. Rows with the same id and text are treated as one document. Rows with a null id
    or text, or whose id maps to conflicting texts, are excluded. Empty input produces an empty result.
    """
    return search_repeats(docs, rule, id_col, text_col).passages


def search_repeats(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SourceSearch:
    """Run the search for ``find_repeats`` and return it, including the comparison count for high-frequency spans."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    num_docs, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    candidates = join_windows(
        texts,
        num_docs,
        total_bytes / _BYTES_PER_WORD * rule.hashes * 2 / rule.span,
        partial(text_windows, width=rule.width, span=rule.span, hashes=rule.hashes),
        partial(_build_candidates, rule=rule),
        ", ".join(f"{name} long" for name in _CANDIDATE_FIELDS),
    )
    is_frequent = F.col("doc_id") == F.col("source_id")
    frequent_shingle_count = F.sum(F.when(is_frequent, F.col("stop") - F.col("start")))
    candidates = materialize_with_metrics(
        candidates,
        release=True,
        crowded=F.count_if(is_frequent),
        starts=frequent_shingle_count,
    )
    pairs = candidates.frame.filter(~is_frequent)
    spans = _fetch_spans(
        texts,
        rule.width,
        crowded=candidates.frame.filter(is_frequent).select("doc_id", "start", "stop"),
        copy=pairs.select("doc_id", "start", "stop"),
        source=pairs.select("source_id", "source_start", "source_stop"),
    )

    def filter_by_role(role: str) -> DataFrame:
        return spans.frame.filter(F.col("role") == role).drop("role")

    source_key = ["source_id", "source_start", "source_stop"]
    sources = replace(
        spans, frame=filter_by_role("source").toDF(*source_key, "source_shingles")
    )
    targets = pairs.join(filter_by_role("copy"), ["doc_id", "start", "stop"])
    joined = skew_join(
        targets, sources, source_key, sizes=pairs.withColumn("records", F.lit(1))
    )
    known_passages = materialize_with_metrics(
        joined.mapInArrow(partial(_verify_candidates, rule=rule), PASSAGES_SCHEMA),
        release=True,
    ).frame
    return SourceSearch(
        filter_by_role("crowded").drop("stop"),
        candidates.metrics["starts"] or 0,
        known_passages,
        rule,
    )


def remove_repeats(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all rows with the passages from ``find_repeats`` removed; the earliest document keeps each passage.

    Adds or replaces ``removed_words`` and ``passages`` (first_word, end_word, source_id, similarity). Each passage
    is removed with its trailing whitespace, or its leading whitespace at the end of a text. All other texts,
    including nulls, are unchanged.
    """
    key_col, passages_col, result_col = (
        unique_column_name(docs, name) for name in ("_doc_id", "_passages", "_cut")
    )
    repeats = find_repeats(docs, rule, id_col, text_col).groupBy(
        F.col("doc_id").alias(key_col)
    )
    repeats = materialize_with_metrics(
        repeats.agg(
            F.sort_array(F.collect_set(F.struct(*_PASSAGE_FIELDS[1:]))).alias(
                passages_col
            )
        )
    ).frame
    empty_passages = F.array().cast(repeats.schema[passages_col].dataType)
    doc_id = F.col(id_col).cast("long")
    text = F.col(text_col).cast("string")

    candidate_docs, unmatched_docs = split_by_keys(
        docs, doc_id, repeats.select(key_col)
    )
    joined = candidate_docs.join(repeats, doc_id == F.col(key_col), "left").withColumn(
        passages_col, F.coalesce(passages_col, empty_passages)
    )
    remove_passages_udf = F.arrow_udf(
        _remove_passages, "text binary, words long"
    ).asNondeterministic()
    deduplicated = joined.withColumn(
        result_col, remove_passages_udf(text.cast("binary"), passages_col)
    ).withColumns(
        {
            text_col: F.col(result_col)["text"].cast("string"),
            "removed_words": F.col(result_col)["words"],
            "passages": F.col(passages_col),
        }
    )
    unchanged = unmatched_docs.withColumns(
        {
            text_col: text,
            "removed_words": F.lit(0).cast("long"),
            "passages": empty_passages,
        }
    )
    return unchanged.union(deduplicated.drop(key_col, passages_col, result_col))


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, shift: int, rule: PassageRule
) -> Iterator[tuple]:
    """Yield (start, stop, similarity) for each span of shingles in ``target`` that matches a span in ``source``.

    A span begins and ends with a shared shingle. Spans below the similarity threshold are split at their largest
    gap. Spans are also split wherever they would include half a passage of original text.
    """
    target_pos, source_pos = _align(target, source, shift)
    breaks = [
        0,
        *(np.flatnonzero(np.diff(target_pos) > rule.longest_step) + 1),
        len(target_pos),
    ]
    pending = list(zip(breaks, breaks[1:])) if len(target_pos) else []
    while pending:
        first, end = pending.pop()
        start, stop = target_pos[first], target_pos[end - 1] + 1
        if stop - start < rule.span:
            continue
        low = source_pos[first:end].min()
        high = source_pos[first:end].max() + 1
        source_ranges = {
            (low, max(high, low + rule.span)),
            (max(min(low, high - rule.span), 0), high),
        }
        similarity = max(
            _jaccard(target[start:stop], source[left:right])
            for left, right in source_ranges
        )
        if similarity >= rule.threshold:
            yield start, stop, similarity
        else:
            gaps = np.maximum(
                np.diff(target_pos[first:end]), np.abs(np.diff(source_pos[first:end]))
            )
            largest_gaps = np.flatnonzero(gaps == gaps.max())
            split_index = first + largest_gaps[len(largest_gaps) // 2] + 1
            pending += [(first, split_index), (split_index, end)]


def _align(
    target: np.ndarray, source: np.ndarray, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source positions of shared shingles, choosing the match closest to offset ``shift``."""
    source_keys = np.sort(source.astype(np.int64) << 31 | np.arange(len(source)))
    search_keys = target.astype(np.int64) << 31 | np.clip(
        np.arange(len(target)) + shift, 0, len(source)
    )
    insertion_points = np.searchsorted(source_keys, search_keys)
    before = source_keys.take(insertion_points - 1, mode="clip")
    after = source_keys.take(insertion_points, mode="clip")
    matches_before = before >> 31 == target
    matches_after = after >> 31 == target
    nearest = np.where(
        matches_before
        & (~matches_after | (search_keys - before < after - search_keys)),
        before,
        after,
    )
    target_pos = np.flatnonzero(matches_before | matches_after)
    return target_pos, nearest[target_pos] & (1 << 31) - 1


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    left = set(left.tolist())
    right = set(right.tolist())
    return len(left & right) / len(left | right)


def _build_candidates(matches: Matches, rule: PassageRule) -> pa.RecordBatch:
    """Build candidate (target, source) span pairs, plus high-frequency spans marked as their own source."""
    cross_doc = matches.take(matches.source != matches.doc)
    cross_doc = cross_doc.take(
        np.lexsort((cross_doc.shift, cross_doc.source, cross_doc.doc))
    )
    is_group_start = np.ones(len(cross_doc.doc), bool)
    is_group_start[1:] = (
        (np.diff(cross_doc.doc) != 0)
        | (np.diff(cross_doc.source) != 0)
        | (np.diff(cross_doc.shift) > 2 * rule.span)
    )
    first_match, last_match = find_covered_spans(
        cross_doc, np.cumsum(is_group_start), rule.votes, gap=3 * rule.span
    )

    def widen_span(
        start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        low = np.maximum(np.minimum(start, stop) - rule.span, 0)
        high = np.maximum(start, stop) + 2 * rule.span
        return low - low % SPAN_STEP, high + -high % SPAN_STEP

    target_range = widen_span(first_match.start, last_match.stop)
    source_range = widen_span(
        first_match.start + first_match.shift, last_match.stop + last_match.shift
    )
    pairs = (
        first_match.doc,
        *target_range,
        first_match.source,
        *source_range,
        first_match.shift,
    )

    def merge_matches(selected: Matches, min_votes: int, gap: int = 0) -> Matches:
        first_match, last_match = find_covered_spans(
            selected, selected.doc, min_votes, gap
        )
        return first_match._replace(stop=last_match.stop)

    # Where enough min-hashes occur elsewhere, a single high-frequency one can leave the true source one vote short.
    shared = merge_matches(matches, rule.votes)
    frequent = merge_matches(matches.take(matches.crowded), 1)
    overlap = merge_matches(
        Matches(*map(np.concatenate, zip(shared, frequent))), 2, gap=3 * rule.span
    )
    self_pairs = (
        *(
            overlap.doc,
            np.maximum(overlap.start - rule.span, 0),
            overlap.stop + 2 * rule.span,
        )
        * 2,
        overlap.shift,
    )
    return pa.record_batch(
        [np.concatenate(field) for field in zip(pairs, self_pairs)],
        list(_CANDIDATE_FIELDS),
    )


def _fetch_spans(
    texts: DataFrame, width: int, **spans_by_role: DataFrame
) -> MeasuredDataFrame:
    """Return (role, doc_id, start, stop, shingles) for the (doc_id, start, stop) spans requested for each role.

    32-bit hashes are enough to compare two spans. Hashes for the ``crowded`` role become join keys and keep 64 bits.
    """
    tagged_spans = [
        df.toDF("doc_id", "start", "stop").withColumn("role", F.lit(role))
        for role, df in spans_by_role.items()
    ]
    by_document = reduce(DataFrame.union, tagged_spans).groupBy("doc_id")
    requests = materialize_with_metrics(
        by_document.agg(F.expr("collect_set(struct(role, start, stop)) AS wanted"))
    ).frame
    requested_texts, _ = split_by_keys(
        texts, F.col("doc_id"), requests.select("doc_id")
    )
    is_consistent = F.expr("min(xxhash64(text)) = max(xxhash64(text)) AS agrees")
    requested_texts = (
        requested_texts.groupBy("doc_id")
        .agg(F.first("text").alias("text"), is_consistent)
        .filter("agrees")
    )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            shingles, counts = hash_shingles(batch["text"], width)
            doc_shingles = np.split(shingles, group_offsets(counts)[1:-1])
            rows = np.arange(len(batch)).repeat(
                batch["wanted"].value_lengths().to_numpy()
            )
            role, start, stop = batch["wanted"].flatten().flatten()
            span_bytes = [
                doc_shingles[row][low:high]
                .astype(np.uint64 if span_role == "crowded" else np.uint32)
                .tobytes()
                for row, span_role, low, high in zip(
                    rows, role.tolist(), start.tolist(), stop.tolist()
                )
            ]
            columns = {
                "role": role,
                "doc_id": batch["doc_id"].take(rows),
                "start": start,
                "stop": stop,
            }
            yield pa.record_batch(
                {**columns, "shingles": pa.array(span_bytes, pa.binary())}
            )

    schema = "role string, doc_id long, start long, stop long, shingles binary"
    return materialize_with_metrics(
        requested_texts.join(requests.hint("merge"), "doc_id").mapInArrow(
            extract_spans, schema
        ),
        release=True,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "shingles"):
        passages = []
        for pair in batch.to_pylist():
            target, source = (
                np.frombuffer(pair[column], np.uint32)
                for column in ("shingles", "source_shingles")
            )
            origin = pair["start"]
            shift = origin + pair["shift"] - pair["source_start"]
            for start, stop, similarity in find_similar_spans(
                target, source, shift, rule
            ):
                passages.append(
                    (
                        pair["doc_id"],
                        origin + start,
                        origin + stop + rule.width - 1,
                        pair["source_id"],
                        similarity,
                    )
                )
        if passages:
            yield pa.record_batch(
                [np.array(field) for field in zip(*passages)], list(_PASSAGE_FIELDS)
            )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned_texts = []
    removed_counts = np.zeros(len(texts), np.int64)
    for row, doc_passages in enumerate(passages.to_pylist()):
        text = texts[row].as_py()
        if doc_passages and text:
            words = tokenize(texts.slice(row, 1))
            is_removed = np.zeros(len(words.starts) + 1, bool)
            for passage in doc_passages:
                is_removed[passage["first_word"] : passage["end_word"]] = True
            boundaries = np.flatnonzero(np.diff(is_removed, prepend=False))
            retained_bounds = [
                0,
                *np.append(words.starts, len(text))[boundaries],
                len(text),
            ]
            text = b"".join(
                text[start:stop]
                for start, stop in zip(retained_bounds[::2], retained_bounds[1::2])
            )
            text, removed_counts[row] = (
                text.rstrip() if is_removed[-2] else text
            ), is_removed.sum()
        cleaned_texts.append(text)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), removed_counts], ["text", "words"]
    )
