"""Main-text extraction that detects each host's template with a suffix array over its pages.

The pages of a host are concatenated into one token stream of words and block markers. Sorting the stream's suffixes
groups identical token runs, which gives the number of distinct pages containing each run. Blocks covered by repeated
runs are classified as template and removed; the remaining unique runs form the main text.

Repetition cannot detect boilerplate that varies between pages, such as reader comments, or anything on a host with
a single page. Blocks that the markup identifies as boilerplate are therefore removed as well. If the markup does not
identify an article, the main text is the run of unique blocks around the title.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausemill.llm.buffers import (
    as_lists,
    blocks,
    objects,
    lengths_to_offsets,
    parent_indices,
    segment_sum,
)
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct
from clausemill.llm.page_blocks import Block, block_texts, page_blocks
from clausemill.llm.page_roles import ARTICLE, FURNITURE, UNMARKED
from clausemill.llm.suffixes import (
    SuffixRangePartitioner,
    TokenStream,
    merge_boundary_runs,
    block_bounds,
    count_covered_words,
    repeats_within_ranges,
)
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.sources.workspace import materialize

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_NO_HOST = 0
_SAMPLED_PAGES_PER_RANGE = 16

# Per-block metadata, which is all that is retained of a page's blocks during template detection.
_OUTLINE = (
    "role array<tinyint>, slot array<bigint>, depth array<int>, shared_depth array<int>, rank array<tinyint>, "
    "n_words array<int>, n_bytes array<int>"
)
# Each page produces one row per sampled suffix, plus one outline row with a null position.
_PARSED = (
    f"range int, is_cut boolean, host bigint, content bigint, page bigint, outline struct<{_OUTLINE}>, "
    "suffix bigint, position int"
)
# Whether each block is covered by runs that occur on at least two pages, `article_pages` pages, and `page_share` of
# the host's pages, respectively.
_COVERAGE = "is_repeated array<boolean>, is_frequent array<boolean>, is_everywhere array<boolean>"
_TEMPLATE_RESULT_SCHEMA = "is_template array<boolean>, unique_bytes array<int>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying blocks as part of a host's template.

    A repeat is a recurring run of `run_tokens` words and block markers, or an entire shorter block. A block is covered
    if at least `block_share` of its words fall within repeats. A covered block is template if the repeats occur on
    `page_share` of the pages. Two pages suffice if `slot_share` of all text in the block's slot is repeated, as with
    rotating ads, and `slot_page_share` of the pages have that slot. A passage quoted by a few articles is thus kept.
    Inside an element marked as the article, the repeats must also occur on at least `article_pages` pages.
    """

    run_tokens: int = 8
    block_share: float = 0.6
    page_share: float = 0.6
    slot_share: float = 0.8
    slot_page_share: float = 0.1
    article_pages: int = 4
    trusts_markup: bool = True

    def __post_init__(self) -> None:
        if not 2 <= self.run_tokens <= 29:
            raise ValueError("A run must have 2 to 29 tokens")


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    n_ranges: int | None = None,
) -> DataFrame:
    """Extract the main text from each (page_id, url, html) row.

    Returns `page_id`, `url`, the main `text` and its length in code points, `n_chars`. `n_template_blocks` counts the
    blocks removed as repeats, and `n_marked_blocks` the additional blocks removed because of their markup or position.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines.

    Null HTML yields empty text, and empty input yields no rows. Pages with identical content are counted once, so
    duplicate pages and rows all keep their text, as does an article that is mostly repeated. A page whose URL has
    no host is classified by its markup alone. Other input columns are dropped.

    Pages are parsed twice to avoid materializing their text. Suffixes are sorted in `n_ranges` tasks (by default, one
    per shuffle partition); this number does not affect the result. The text is shuffled only if the lists of blocks
    to keep are too large to broadcast.
    """
    url = col("url").cast("string")
    html = whole_text("html")
    hostname = regexp_extract(lower(url), _HOST, 1)
    host_hash = when(
        hostname != "", shiftrightunsigned(xxhash64(hostname), 1)
    ).otherwise(_NO_HOST)
    rows = pages.select(
        "page_id", url.alias("url"), html.alias("html"), host_hash.alias("host")
    )
    rows = rows.withColumn("page", xxhash64("host", "html"))
    n_ranges = n_ranges or int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    selections = _classify_blocks(
        materialize(
            _measure_coverage(_find_repeats(rows, rules, n_ranges), rules), "outlines"
        ),
        rules,
    )

    texts = apply_arrow_udf(
        lambda htmls: [list(map(block_texts, objects(htmls)))],
        "texts array<string>",
        col("html"),
    )
    joined = _with_totals(
        rows.select("page_id", "url", "page", texts["texts"].alias("texts")),
        selections,
        "page",
    )
    text = array_join(
        transform("kept", lambda block_index: get("texts", block_index)), "\n\n"
    )
    return joined.withColumn("text", text).selectExpr(
        *(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "n_template AS n_template_blocks",
        ),
        "size(texts) - size(kept) - n_template AS n_marked_blocks",
    )


def _find_repeats(rows: DataFrame, rules: TemplateRules, n_ranges: int) -> DataFrame:
    """Return one materialized table of the page outlines and the suffixes that start a repeated run."""
    schema = StructType.fromDDL(_PARSED)

    def parse(pages: DataFrame, ranges: SuffixRangePartitioner) -> DataFrame:
        return pages.select("html", "host", "page").mapInArrow(
            partial(_parse_pages, rules, ranges, to_arrow_schema(schema)), schema
        )

    fraction = _SAMPLED_PAGES_PER_RANGE * n_ranges / max(rows.count(), 1)
    sample = parse(
        rows.sample(min(fraction, 1.0), seed=0), SuffixRangePartitioner.whole()
    ).where("position IS NOT NULL")
    ranges = SuffixRangePartitioner.even_on(sample, n_ranges)
    return materialize(
        repeats_within_ranges(ranges.suffix_arrays(parse(rows, ranges))), "repeats"
    )


def _parse_pages(
    rules: TemplateRules,
    ranges: SuffixRangePartitioner,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    for batch in batches:
        distinct_pages = batch.take(
            np.sort(np.unique(batch["page"], return_index=True)[1])
        )
        for chunk in blocks(distinct_pages["html"]):
            for columns in _outlines_and_suffixes(rules, ranges, distinct_pages[chunk]):
                null_columns = {
                    field.name: pa.nulls(len(columns["page"]), field.type)
                    for field in schema
                }
                yield pa.record_batch(null_columns | columns, schema=schema)


def _outlines_and_suffixes(
    rules: TemplateRules, ranges: SuffixRangePartitioner, pages: pa.RecordBatch
) -> Iterator[dict]:
    parsed = [page_blocks(html) for html in objects(pages["html"])]
    if not rules.trusts_markup:
        parsed = [[block._replace(role=UNMARKED) for block in page] for page in parsed]
    content_texts = (
        "\n".join(block.text for block in page if block.role != FURNITURE)
        for page in parsed
    )
    content_hashes = np.array(
        [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text in content_texts]
    )
    hosts = pages["host"].to_numpy()
    page_keys = pages["page"].to_numpy()
    offsets = lengths_to_offsets(list(map(len, parsed)))

    texts, *fields = (
        zip(*chain(*parsed), strict=True) if offsets[-1] else [()] * len(Block._fields)
    )
    texts = pa.array(texts, pa.large_string())
    outline = dict(zip(Block._fields[1:], np.array(fields, np.int64), strict=True))
    stream = TokenStream(texts, outline["slot"], rules.run_tokens)
    outline |= {"n_words": stream.n_words, "n_bytes": pc.binary_length(texts)}
    outlines = pa.StructArray.from_arrays(
        [as_lists(values, offsets) for values in outline.values()], list(outline)
    )
    shuffle_keys = {
        "range": page_keys % (len(ranges.cuts) + 1),
        "suffix": ~np.abs(page_keys >> 1),
    }
    yield {
        "host": hosts,
        "content": content_hashes,
        "page": page_keys,
        "outline": outlines,
        **shuffle_keys,
    }

    starts = stream.sampled_starts()
    page_starts = stream.bounds[offsets]
    rows = np.searchsorted(page_starts, starts, "right") - 1
    starts = starts[hosts[rows] != _NO_HOST]
    rows = rows[hosts[rows] != _NO_HOST]
    sort_keys = {
        "host": hosts[rows],
        "suffix": stream.keys(starts),
        "content": content_hashes[rows],
    }
    yield {
        **sort_keys,
        "page": page_keys[rows],
        "position": starts - page_starts[rows],
        **ranges.place(*sort_keys.values()),
    }


def _with_totals(pages: DataFrame, totals: DataFrame, *key: str) -> DataFrame:
    return lookup(pages, broadcast_if_small(materialize(totals, "host-totals")), key)


def _measure_coverage(repeats_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each page's outline with its block coverage, its host's `n_pages` and an `is_counted` flag.

    Among a host's pages with identical content, only one is counted.
    """
    repeat = when(isnotnull("position"), struct("position", "n_pages"))
    pages = (
        merge_boundary_runs(repeats_df)
        .groupBy("page", "host", "content")
        .agg(
            first("outline", ignorenulls=True).alias("outline"),
            collect_set(repeat).alias("repeats"),
        )
    )
    by_content = repeats_df.where("position IS NULL").groupBy("host", "content")
    contents = materialize(
        by_content.agg(F.min("page").alias("first"), F.max("page").alias("last")),
        "contents",
    )
    pages = lookup(
        pages,
        broadcast_if_small(contents.where("first != last").drop("last")),
        ["host", "content"],
    )
    pages = _with_totals(
        pages, contents.groupBy("host").agg(count("*").alias("n_pages")), "host"
    )
    inputs = col("repeats"), col("outline.n_words"), col("n_pages")
    coverage_df = pages.withColumn(
        "coverage",
        apply_arrow_udf(partial(_compute_block_coverage, rules), _COVERAGE, *inputs),
    )
    is_counted = "coalesce(first, page) = page AS is_counted"
    return coverage_df.selectExpr(
        "page", "host", "content", "n_pages", is_counted, "outline.*", "coverage.*"
    )


def _compute_block_coverage(
    rules: TemplateRules, repeats: pa.Array, n_words: pa.Array, host_pages: pa.Array
) -> list[pa.Array]:
    offsets, n_words = (
        lengths_to_offsets(pc.list_value_length(n_words).to_numpy()),
        n_words.flatten().to_numpy(),
    )
    rows = parent_indices(lengths_to_offsets(pc.list_value_length(repeats).to_numpy()))
    positions, n_pages = (field.to_numpy() for field in repeats.flatten().flatten())
    starts = block_bounds(n_words, rules.run_tokens)[offsets][rows] + positions
    thresholds = (
        2,
        max(2, rules.article_pages),
        np.maximum(2, rules.page_share * host_pages.to_numpy()[rows]),
    )
    covered_counts = (
        count_covered_words(n_words, starts[n_pages >= min_pages], rules.run_tokens)
        for min_pages in thresholds
    )
    return [
        as_lists(n_covered >= rules.block_share * n_words, offsets)
        for n_covered in covered_counts
    ]


def _classify_blocks(coverage_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the indices of the blocks to keep (`kept`) and the template block count (`n_template`) per `page`."""
    with_slots = _with_totals(coverage_df, _template_slots(coverage_df, rules), "host")
    in_template_slot = transform(
        "slot", lambda slot: array_contains("template_slots", slot).eqNullSafe(True)
    )
    feature_cols = (
        "n_pages",
        "n_words",
        "n_bytes",
        "is_repeated",
        "is_frequent",
        "is_everywhere",
    )
    features = struct(*feature_cols, in_template_slot.alias("in_template_slot"))
    classified = expand_struct(
        with_slots,
        apply_arrow_udf(_find_template, _TEMPLATE_RESULT_SCHEMA, col("role"), features),
    )
    # Materialize to split the stage: two Python steps in one stage would double the Python workers per executor.
    classified = materialize(
        classified.drop(*feature_cols, "template_slots"), "judged-outlines"
    )
    outlines = _anchor_blocks(classified)

    joined = _with_totals(outlines, _main_run_depths(outlines), "host", "layout")
    is_near = transform("closeness", lambda closeness: closeness >= col("main_depth"))
    pages_with_outliers = joined.select("page", is_near.alias("is_near")).where(
        array_contains("is_near", False)
    )
    joined = _with_totals(classified, pages_with_outliers, "page")
    is_near = coalesce("is_near", array_repeat(lit(True), size("role")))
    features = struct("slot", "is_template", is_near.alias("is_near"))
    selection = apply_arrow_udf(
        _select_content_blocks,
        "kept array<int>, n_template bigint",
        col("role"),
        features,
    )
    return joined.select("page", selection.alias("verdict")).select("page", "verdict.*")


def _template_slots(coverage_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each host's `template_slots`: slots that occur on many of its pages and contain mostly repeated text."""
    block = inline(arrays_zip("slot", "n_words", "is_repeated"))
    blocks_df = coverage_df.where("n_pages > 1").select(
        "host", "n_pages", "content", "is_counted", block
    )
    counted_words = col("n_words") * col("is_counted").cast("int")
    slot_stats = blocks_df.groupBy("host", "n_pages", "slot").agg(
        count_distinct("content").alias("slot_pages"),
        F.sum(counted_words * col("is_repeated").cast("int")).alias("repeated"),
        greatest(F.sum(counted_words), lit(1)).alias("total"),
    )
    common_slots = slot_stats.where(
        col("slot_pages") >= rules.slot_page_share * col("n_pages")
    )
    template_slots = common_slots.where(
        col("repeated") >= rules.slot_share * col("total")
    )
    return template_slots.groupBy("host").agg(
        collect_list("slot").alias("template_slots")
    )


def _flatten_fields(pages: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [
        pages.field(name).flatten().to_numpy(zero_copy_only=False) for name in names
    ]


def _find_template(roles: pa.Array, pages: pa.StructArray) -> list:
    """Return each block's template flag and its size in bytes, zeroed for template and marked blocks."""
    offsets = lengths_to_offsets(pc.list_value_length(roles).to_numpy())
    roles = roles.flatten().to_numpy()
    n_words, n_bytes, in_template_slot = _flatten_fields(
        pages, "n_words", "n_bytes", "in_template_slot"
    )
    is_repeated, is_frequent, is_everywhere = _flatten_fields(
        pages, "is_repeated", "is_frequent", "is_everywhere"
    )
    is_template = is_everywhere | is_repeated & in_template_slot
    page_indices = parent_indices(offsets)

    # If most of an article's words would be removed as template, treat it as republished and keep it.
    article_words = n_words * (roles == ARTICLE)
    is_republished = 2 * segment_sum(
        article_words * is_template, offsets
    ) > segment_sum(article_words, offsets)
    is_template &= (roles != ARTICLE) | is_frequent & ~is_republished[page_indices]
    has_content = segment_sum(~is_template & (roles != FURNITURE), offsets) > 0
    has_enough_pages = pages.field("n_pages").to_numpy() > 2
    is_template &= (
        has_content[page_indices]
        | (roles == FURNITURE)
        | is_everywhere & has_enough_pages[page_indices]
    )
    return [
        as_lists(is_template, offsets),
        as_lists(n_bytes * (~is_template & (roles == UNMARKED)), offsets),
    ]


def _anchor_blocks(classified: DataFrame) -> DataFrame:
    """Select an anchor block for each page, dropping pages that have none.

    The anchor is a unique title, falling back to a paragraph, in the slot with the most unique text on the host.
    `layout` is the anchor's slot, and a block's `closeness` is the depth of its lowest common ancestor with the anchor.
    """
    outlines = classified.select(
        "page",
        "host",
        "is_counted",
        "slot",
        "depth",
        "shared_depth",
        "rank",
        "unique_bytes",
    )
    outlines = outlines.where(array_max("unique_bytes") > 0)
    block = posexplode(arrays_zip("slot", "rank", "unique_bytes")).alias(
        "place", "block"
    )
    unique_blocks = (
        outlines.select("page", "host", "is_counted", block)
        .select("*", "block.*")
        .where("unique_bytes > 0")
    )
    slot_sizes = (
        unique_blocks.where("is_counted")
        .groupBy("host", "slot")
        .agg(F.sum("unique_bytes").alias("slot_bytes"))
    )
    anchor = max_by("place", struct("rank", "slot_bytes", -col("place"))).alias(
        "anchor"
    )
    anchors = (
        lookup(unique_blocks.where("rank > 0"), slot_sizes, ["host", "slot"])
        .groupBy("page")
        .agg(anchor)
    )
    closeness = apply_arrow_udf(
        _compute_anchor_closeness,
        "closeness array<int>",
        col("depth"),
        col("shared_depth"),
        col("anchor"),
    )
    anchored = expand_struct(outlines.join(anchors, "page"), closeness).withColumn(
        "layout", get("slot", "anchor")
    )
    return materialize(
        anchored.select(
            "page", "host", "is_counted", "layout", "closeness", "unique_bytes"
        ),
        "layouts",
    )


def _compute_anchor_closeness(
    depths: pa.Array, shared: pa.Array, anchors: pa.Array
) -> list:
    offsets = lengths_to_offsets(pc.list_value_length(depths).to_numpy())
    depths = depths.flatten().to_numpy()
    shared = shared.flatten().to_numpy()
    closeness = np.zeros(len(depths), np.int32)
    for (start, end), anchor in zip(
        pairwise(offsets.tolist()), offsets[:-1] + anchors.to_numpy(), strict=True
    ):
        before = np.minimum.accumulate(
            np.r_[depths[anchor] - 1, shared[anchor:start:-1]]
        )
        after = np.minimum.accumulate(
            np.r_[depths[anchor] - 1, shared[anchor + 1 : end]]
        )
        closeness[start:end] = np.r_[before[:0:-1], after]
    return [as_lists(closeness, offsets)]


def _main_run_depths(outlines: DataFrame) -> DataFrame:
    """Return `main_depth` per host and layout: the depth of the innermost container with most of the unique text."""
    block = inline(arrays_zip("closeness", "unique_bytes"))
    blocks_df = outlines.where("is_counted").select("host", "layout", block)
    bytes_by_depth = blocks_df.groupBy("host", "layout", "closeness").agg(
        F.sum("unique_bytes").alias("size")
    )
    layout_window = Window.partitionBy("host", "layout")
    reaches_median = 2 * F.sum("size").over(
        layout_window.orderBy("closeness")
    ) >= F.sum("size").over(layout_window)
    candidate_depths = bytes_by_depth.withColumn("is_half", reaches_median).where(
        "is_half"
    )
    return candidate_depths.groupBy("host", "layout").agg(
        F.min("closeness").alias("main_depth")
    )


def _select_content_blocks(roles: pa.Array, pages: pa.StructArray) -> list:
    """Drop template blocks, marked boilerplate, and unique blocks outside the main run, such as comments and teasers.

    Blocks elsewhere on the page that share a slot with the main run are treated as part of it.
    """
    offsets = lengths_to_offsets(pc.list_value_length(roles).to_numpy())
    roles = roles.flatten().to_numpy()
    slots, is_template, is_near = _flatten_fields(
        pages, "slot", "is_template", "is_near"
    )
    page_slot_keys = (
        parent_indices(offsets) * len(slots) + np.unique(slots, return_inverse=True)[1]
    )
    is_content = ~is_template & (
        (roles == ARTICLE)
        | (roles == UNMARKED) & np.isin(page_slot_keys, page_slot_keys[is_near])
    )
    block_indices = np.arange(len(roles)) - offsets[parent_indices(offsets)]
    return [
        as_lists(block_indices[is_content], lengths_to_offsets(is_content)[offsets]),
        segment_sum(is_template, offsets),
    ]
