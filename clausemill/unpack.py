"""Unpacks full submission files into the archive's directory tree."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, count, when

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators import submissions
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.operators.submissions import ALL_8K_FILINGS, FilingSelection
from clausemill.sources import tree
from clausemill.sources.tables import write_table
from clausemill.sources.workspace import materialize

logger = logging.getLogger(__name__)


def unpack(
    envelopes: DataFrame,
    root: str,
    rejects_path: str,
    selection: FilingSelection = ALL_8K_FILINGS,
) -> DataFrame:
    """Writes each document of the selected envelopes as a file under `root` and returns a manifest of the files.

    Writes are idempotent and leave other files in the tree untouched, so quarters can be unpacked separately,
    in any order, and rerun. Malformed envelopes and documents that cannot be stored as files are written to
    the table at `rejects_path` as (path, position, defect), in a partition for this selection.

    The first pass lists the documents without their bodies and selects one per file. The second pass writes
    the bodies from the tasks that read them, skipping only those whose checksum differs from the selected one.
    """
    defect = coalesce("defect", when(~tree.is_storable(), "unsafe_path"))
    documents = submissions.extract_enclosed_files(envelopes, selection).withColumn(
        "defect", defect
    )
    metadata = materialize(tree.with_checksums(documents).drop("content"), "documents")
    manifest = submissions.deduplicate_enclosed_files(
        metadata.filter("defect IS NULL").drop("defect")
    )
    candidates = lookup(
        metadata,
        manifest.selectExpr(*FILE_KEY, "content_md5 AS chosen_md5"),
        FILE_KEY,
        "inner",
    )
    conflicts = materialize(
        candidates.filter("content_md5 != chosen_md5").select("path", "position"),
        "overruled",
    )
    valid_documents = documents.filter("defect IS NULL").select(
        *FILE_KEY, "content", "path", "position"
    )
    tree.write_tree(
        valid_documents.join(
            broadcast_if_small(conflicts), ["path", "position"], "left_anti"
        ),
        root,
    )

    metrics = Observation()
    defects = metadata.select("path", "position", "defect").dropna(subset="defect")
    write_table(
        defects.observe(metrics, count("*").alias("n")),
        f"{rejects_path}/selection={selection.name}",
    )
    logger.info(
        "Unpacked into %s; %d broken envelopes and documents are listed in %s",
        root,
        metrics.get["n"],
        rejects_path,
    )
    return manifest
