"""Quality filtering: per-document metrics and removal of boilerplate lines shared by many documents of a host.

Lines are normalized and hashed, then Spark computes each line's document frequency per host, counting near-duplicate
documents once. A final pass removes the lines above the thresholds and rejects documents with too little text left.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    xxhash64,
)

from clausemill.llm.buffers import (
    as_lists,
    objects,
    lengths_to_offsets,
    parent_indices,
    mix64,
    segment_sum,
)
from clausemill.llm.columns import (
    apply_arrow_udf,
    unique_column_name,
    whole_text,
    expand_struct,
    with_lookup_value,
)
from clausemill.llm.words import WhitespaceTokens
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
)

_SYMBOLS = b"#*$%&|<>"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_IN_LINES = (string.punctuation + string.whitespace).encode()
_LINE_END_BYTES = 32
_LINE_FIELDS = ("size", "line", "opening", "ending")
_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_removed_lines bigint, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `check_quality`.

    A line is removed from a host's documents if it appears in more than `line_documents` of them, regardless of host
    size. If `line_share` is above 0, the line must also appear in more than that fraction of the host's documents.

    Lines are also used to detect near-duplicates. A line is shared (`borrowed`) if its prefix or suffix appears in
    more than `line_documents` documents, which tolerates most edits. A document is a near-duplicate if its shared text
    implies a Jaccard similarity of at least `copy_percent` with a document of the same size. Near-duplicates with the
    same longest common line count as one document. If they are the majority of the documents with that longest line,
    the group also includes the others whose text is at least half shared.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    line_documents: int = 10
    line_share: float = 0
    min_remaining_percent: int = 25
    copy_percent: int = 80


def check_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    host_col: str = "source",
    max_shipped_lines: int = 2_000_000,
) -> DataFrame:
    """Add quality metrics for the original text, the text without its host's frequent lines, and a pass/fail flag.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`
    (occurrences of `#*$%&|<>`), `n_dup_lines` (non-blank lines equal to an earlier line) and `n_repeat_words` (words
    in repeated n-grams). `base_failed` flags documents with too few words or too many repeated words.
    `clean_text` is the text after dropping `n_removed_lines` lines. `kept` is false if `base_failed` is true or less
    than `min_remaining_percent` of the code points remain.

    Line matching ignores case, digit values, and ASCII punctuation and whitespace; lines that are empty after
    normalization are never removed. A line with no letters or mostly digits is numeric data and keeps its values.
    Documents with identical line sets count once, as do near-duplicates, so duplication does not make a line frequent.
    Duplicate rows get the same result, null text is treated as empty and fails, null hosts are grouped as one host,
    and empty input returns no rows.

    Only line hashes are shuffled. Up to `max_shipped_lines` frequent line hashes (8 bytes each) are sent in the task
    closure; above that, they are joined to the documents instead, with the same result.
    """
    inputs = whole_text(text_col), xxhash64(col(host_col).cast("string"))
    line_sets = docs.select(
        inputs[1].alias("host"), _build_line_set(*inputs).alias("lines")
    ).distinct()
    line_sets = materialize(line_sets.withColumn("key", xxhash64("lines")), "line-sets")
    frequent = rebalance_for_write(_frequent_lines(line_sets, rules))
    frequent, n_frequent = materialize_with_metric(
        frequent, count("*"), "frequent-lines"
    )
    if n_frequent <= max_shipped_lines:
        evaluate = partial(
            _evaluate_quality, rules, np.sort(frequent.toArrow()["line"].to_numpy())
        )
        return expand_struct(docs, apply_arrow_udf(evaluate, _COLUMNS, *inputs))

    def evaluate_joined(texts: pa.Array, hosts: pa.Array, removals: pa.Array) -> list:
        return _evaluate_quality(
            rules, np.unique(removals.flatten().to_numpy()), texts, hosts
        )

    occurrences = line_sets.select("key", explode("lines.line").alias("line"))
    removals = (
        lookup(occurrences, frequent, "line", "left_semi")
        .groupBy("key")
        .agg(collect_set("line").alias("value"))
    )
    removals_col = unique_column_name(docs, "removals")
    joined = with_lookup_value(
        docs, xxhash64(_build_line_set(*inputs)), removals, removals_col
    )
    return expand_struct(
        joined, apply_arrow_udf(evaluate_joined, _COLUMNS, *inputs, col(removals_col))
    ).drop(removals_col)


def _frequent_lines(line_sets: DataFrame, rules: QualityRules) -> DataFrame:
    """Count documents per line, prefix and suffix, then recount the common lines with near-duplicates collapsed."""
    hashes = line_sets.selectExpr(
        "explode(array_distinct(lines.line || lines.opening || lines.ending)) AS hash"
    )
    common_hashes = (
        hashes.groupBy("hash")
        .count()
        .filter(col("count") > rules.line_documents)
        .select("hash")
    )
    common_hashes = broadcast_if_small(
        materialize(rebalance_for_write(common_hashes), "common-lines")
    )

    total_size = expr("aggregate(lines.size, 0L, (sum, size) -> sum + size)")
    lines = line_sets.withColumn("total", total_size).select(
        "host", "key", "total", inline("lines")
    )
    matches = lookup(
        lines.selectExpr("*", "explode(array(line, opening, ending)) AS hash"),
        common_hashes,
        "hash",
        "left_semi",
    )
    shared_lines = matches.groupBy("host", "key", "total", "line", "size").agg(
        expr("bool_or(hash = line) AS is_common")
    )
    doc_stats = shared_lines.groupBy("host", "key", "total").agg(
        F.sum("size").alias("borrowed"),
        expr("max(struct(size, line)) FILTER (WHERE is_common)")["line"].alias(
            "family"
        ),
        expr("collect_list(line) FILTER (WHERE is_common) AS lines"),
    )
    occurrences = _with_origins(doc_stats.dropna(), rules).select(
        "host", "origin", explode("lines").alias("line")
    )
    counts = occurrences.groupBy("host", "line").agg(
        count_distinct("origin").alias("count")
    )
    frequent = counts.filter(col("count") > rules.line_documents)
    if rules.line_share:
        host_thresholds = line_sets.groupBy("host").agg(
            (rules.line_share * count("*")).alias("limit")
        )
        frequent = lookup(frequent, host_thresholds, "host").filter(
            col("count") > col("limit")
        )
    return frequent.select("line")


def _with_origins(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the deduplication key `origin`: the document's `family` if it is a near-duplicate, otherwise its `key`."""
    is_copy = 100 * col("borrowed") >= rules.copy_percent * (
        2 * col("total") - col("borrowed")
    )
    doc_stats = materialize(
        rebalance_for_write(doc_stats.withColumn("is_copy", is_copy)), "borrowers"
    )
    duplicate_families = (
        doc_stats.groupBy("family")
        .agg(expr("2 * count_if(is_copy) > count(*) AS is_copied"))
        .filter("is_copied")
    )
    origin = expr("if(is_copy OR is_copied AND 2 * borrowed >= total, family, key)")
    return lookup(doc_stats, duplicate_families, "family").withColumn("origin", origin)


def _build_line_set(text: Column, host: Column) -> Column:
    """Return a text's distinct normalized lines, each as its size and the hashes of the line, prefix and suffix."""

    def fingerprint_lines(texts: pa.Array, hosts: pa.Array) -> list[pa.Array]:
        normalized, salts, offsets = _normalized_lines(texts, hosts)
        sizes = np.fromiter(map(len, normalized), np.int64)
        line_hashes = _hash_lines(normalized, salts)
        affix_slices = slice(_LINE_END_BYTES), slice(-_LINE_END_BYTES, None)
        affix_hashes = (
            _hash_lines([line[affix] for line in normalized], salts + i)
            for i, affix in enumerate(affix_slices, start=1)
        )
        fields = (
            sizes,
            line_hashes,
            *(
                np.where(sizes > _LINE_END_BYTES, hashes, line_hashes)
                for hashes in affix_hashes
            ),
        )
        order = np.lexsort((line_hashes, parent_indices(offsets)))
        keep_mask = line_hashes[order] != np.roll(line_hashes[order], 1)
        keep_mask[offsets[:-1]] = True
        keep_mask &= sizes[order] > 0
        lines = pa.StructArray.from_arrays(
            [field[order[keep_mask]] for field in fields], _LINE_FIELDS
        )
        return [as_lists(lines, lengths_to_offsets(keep_mask)[offsets])]

    schema = (
        f"lines array<struct<{', '.join(f'{name} bigint' for name in _LINE_FIELDS)}>>"
    )
    return apply_arrow_udf(fingerprint_lines, schema, text, host)["lines"]


def _normalized_lines(
    texts: pa.Array, hosts: pa.Array
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the normalized lines, the host hash of each line, and each text's offset into the lines."""

    def normalize_line(line: bytes, has_letter: bool) -> bytes:
        masked = line.translate(_DIGITS_AS_ZERO, _IGNORED_IN_LINES)
        n_digits = masked.count(b"0")
        return (
            b" ".join(line.split())
            if n_digits and (not has_letter or 2 * n_digits > len(masked))
            else masked
        )

    line_lists = pc.split_pattern(pc.utf8_lower(texts), "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_letter = objects(pc.match_substring_regex(lines, r"\pL"))
    normalized = list(
        map(normalize_line, objects(lines.cast(pa.large_binary())), has_letter)
    )
    return (
        normalized,
        hosts.to_numpy().view(np.uint64)[parent_indices(offsets)],
        offsets,
    )


def _hash_lines(lines: list[bytes], salts: np.ndarray) -> np.ndarray:
    return mix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64) ^ salts
    ).view(np.int64)


def _evaluate_quality(
    rules: QualityRules, frequent: np.ndarray, texts: pa.Array, hosts: pa.Array
) -> list:
    words = WhitespaceTokens.of(texts)
    n_words = np.diff(words.offsets)
    word_chars = segment_sum(
        pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
    )
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    encoded = objects(texts.cast(pa.large_binary()))
    n_symbols = [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded]
    nonblank_lines = (
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in encoded
    )
    n_dup_lines = [len(lines) - len(set(lines)) for lines in nonblank_lines]

    normalized, salts, offsets = _normalized_lines(texts, hosts)
    line_hashes = _hash_lines(normalized, salts)
    is_removed = np.searchsorted(frequent, line_hashes, "right") > np.searchsorted(
        frequent, line_hashes
    )
    remaining = pc.split_pattern(texts, "\n").flatten().filter(pa.array(~is_removed))
    clean_texts = pc.binary_join(
        as_lists(remaining, lengths_to_offsets(~is_removed)[offsets]),
        pa.scalar("\n", texts.type),
    )
    chars_after, chars_before = (
        pc.utf8_length(array).to_numpy().astype(np.int64)
        for array in (clean_texts, texts)
    )
    kept = ~base_failed & (
        100 * chars_after >= rules.min_remaining_percent * chars_before
    )
    n_removed = segment_sum(is_removed, offsets)
    return [
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        kept,
        n_removed,
        clean_texts,
    ]


def _count_repeated_words(words: WhitespaceTokens, ngram_size: int) -> np.ndarray:
    hashes, is_complete = words.windows(ngram_size)
    keys = (hashes + parent_indices(words.offsets).view(np.uint64))[is_complete]
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = np.flatnonzero(is_complete)[
        pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(ngram_size):
        is_covered[starts + shift] = True
    return segment_sum(is_covered, words.offsets)
