"""Jobs that audit a run and check the quality of its dates, names and rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clausemill.operators import failures, quality, reviews
from clausemill.operators.archive import firm_folders
from clausemill.plans.inputs import read_headers, read_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.ingested import read_file_states
from clausemill.sources.tables import read_corpus, read_table, table_path, write_table
from clausemill.sources.workspace import materialize_with_metric, scratch_path

logger = logging.getLogger(__name__)


def extraction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write an audit table with the `outcome` of every file in the archive.

    The outcome is the stage at which a file was filtered out, or 'written'. `n_found` counts its records, and
    `n_written` counts those written to the dataset as the firm's first occurrence of a sentence.
    """
    return write_table(
        quality.file_outcomes(read_corpus(spark, data_dir), rules),
        output or scratch_path(spark, "log"),
    )


def run_totals(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the number of firms, files and sentences remaining after each pipeline stage."""
    return quality.count_by_stage(read_corpus(spark, data_dir), rules)


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and submissions that have no stored content and need redownloading, with their `role`.

    `error` is the cause recorded by `ingest`, if it created the tables. `identifies_firm` marks the submission that
    would have provided its folder's CIK and name.
    """
    files = read_file_states(spark, table_path(data_dir, "attachments"))
    return failures.unreadable_files(files, read_headers(spark, data_dir))


def qc_header_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each firm folder can be identified from its submission header, and the reason if not.

    `status` is the first that applies of 'no_envelope', 'unreadable' (with the `error`), 'no_header', 'no_filer',
    'no_key', 'no_name' and 'other_firm' (no filer matches the folder's CIK). Otherwise it is 'ok'.
    """
    folders = firm_folders(read_table(spark, data_dir, "attachments"))
    return failures.header_coverage(folders, read_headers(spark, data_dir))


def qc_date_coverage(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether `Rules.date_window` is wide enough, per filing year and overall ('all').

    `coverage` is the share of loan exhibits with a date phrase anywhere that also have one inside the window. The
    target is 99%.
    """
    return quality.date_coverage(read_corpus(spark, data_dir), rules)


def qc_date_phrases(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count files and records per `verdict` to assess the reliability of the dataset's raw date phrases.

    A phrase is missing ('no_date', or 'iso_only' if a valid date was found), invalid ('not_a_date'), or a date that
    matches ('agree') or differs from ('disagree') `effective_date_iso`.
    """
    return quality.date_phrase_verdicts(read_corpus(spark, data_dir), rules)


def qc_date_anchors(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the phrases that precede a date in exhibits where the date rule has no match.

    Returns one row per `lead_in`, the three words before an undated loan exhibit's first written date, with the
    files, firms and records that would get a date if the rule included that phrase.
    """
    return quality.missed_date_anchors(read_corpus(spark, data_dir), rules)


def date_rule_accuracy(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the 'phrase' and 'iso' date rules against reviewed dates, in the 'header' and 'whole_text' scopes.

    The difference between scopes is the loss due to `Rules.date_window`. A phrase is correct only if the entire phrase
    is the date. For files that have no date, `n_spurious` counts false positives and `n_undated` true negatives.
    """
    return reviews.date_rule_scores(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "date_reviews"), rules
    )


def qc_name_coverage(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each firm in the dataset has a name, and if not, what to fix in the name file.

    `status` is 'matched', 'blank_name', 'padding_differs' or 'absent'. `match_rate` is the share of matched
    firms. Logs whether it meets the target of 100%.
    """
    statuses = quality.name_status(
        read_records(spark, data_dir, rules), read_table(spark, data_dir, "firm_map")
    )
    statuses, rate = materialize_with_metric(
        statuses, expr("avg(double(status = 'matched'))"), "names"
    )
    if rate is None or rate == 1:
        logger.info(
            "Every firm in the dataset has a name, which meets the target of 100%"
        )
    else:
        logger.warning(
            "%.1f%% of the firms in the dataset have a name, which misses the target of 100%%",
            100 * rate,
        )
    return statuses.withColumn("match_rate", lit(rate).cast("double"))


def qc_review_sample(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES, size: int = 100
) -> DataFrame:
    """Sample `size` dated and `size` undated dataset rows for manual review; undated rows are more error-prone.

    Rows are selected by a hash of firm and sentence, so the sample is deterministic.
    """
    return quality.sample_for_review(
        read_records(spark, data_dir, rules),
        read_table(spark, data_dir, "firm_map"),
        size,
    )
