"""Pipeline run reports and data quality checks. Each scans the archive's text once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    md5,
    try_divide,
    when,
)

from clausemill.functions import dates, keywords
from clausemill.functions import identifiers as ids
from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.markup import is_markup, remove_markup
from clausemill.functions.text import decode_utf8
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.dataset import DATASET_COLUMNS, deduplicate_records
from clausemill.operators.documents import loan_exhibits
from clausemill.operators.firms import attach_names, get_first_name_per_cik
from clausemill.operators.relational import compute_once, lookup, top_per_group
from clausemill.operators.sentences import with_findings
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize

DATE_COVERAGE_TARGET = 0.99


def file_outcomes(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each file's processing `outcome` and its record counts before and after deduplication."""
    role = ids.file_role()
    skip_reasons = {
        "not_listed": ~ids.is_listed(),
        "main_form": role == "main_form",
        "envelope_copy": role == "envelope_copy",
        "unreadable": isnull("content"),
        "empty": expr("text = ''"),
        "no_loan_word": expr("NOT is_loan_exhibit"),
        "no_sentences": expr("size(kept) = 0"),
    }
    findings = materialize(
        with_findings(files, rules).select(
            *FILE_KEY, first_true(skip_reasons).alias("skipped"), "kept"
        )
    )
    written_counts = (
        findings.select(*FILE_KEY, explode("kept").alias("sentence"))
        .groupBy("folder_cik", "sentence")
        .agg(F.min(ids.archive_order()).alias("first"))
        .groupBy("folder_cik", "first.filing_id", "first.file_name")
        .agg(count("*").alias("n_written"))
    )
    found_counts = findings.select(
        *FILE_KEY, "skipped", F.size("kept").cast("bigint").alias("n_found")
    )
    return found_counts.join(written_counts, list(FILE_KEY), "left").selectExpr(
        *FILE_KEY,
        "coalesce(skipped, if(n_written IS NULL, 'only_repeats', 'written')) AS outcome",
        "n_found",
        "coalesce(n_written, 0) AS n_written",
    )


def count_by_stage(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the count remaining after each pipeline stage, from firm folders to dataset rows."""
    stages = (
        with_findings(files.filter(ids.is_firm_folder()), rules)
        .withColumn(
            "long_enough",
            F.filter("sentences", lambda s: keywords.is_long_enough(s, rules)),
        )
        .withColumn(
            "relevant",
            F.filter("long_enough", lambda s: keywords.has_keywords(s, rules)),
        )
        .withColumn(
            "noise_free", F.filter("relevant", lambda s: ~keywords.is_noise(s, rules))
        )
        .withColumn("records", array_distinct("noise_free"))
    )
    counts = {
        "n_exhibits": col("is_exhibit").cast("int"),
        "n_loan_exhibits": col("is_loan_exhibit").cast("int"),
        **{
            f"n_{stage}": F.size(stage)
            for stage in (
                "sentences",
                "long_enough",
                "relevant",
                "noise_free",
                "records",
            )
        },
    }
    # Explode each file into one row per record, plus a null-sentence sentinel row for the file-level counts.
    exploded = stages.withColumns(counts).withColumn(
        "sentence", expr("explode(array_prepend(records, NULL))")
    )
    per_sentence = exploded.groupBy("folder_cik", "sentence").agg(
        *(
            expr(f"sum({name}) FILTER (WHERE sentence IS NULL) AS {name}")
            for name in counts
        )
    )
    return per_sentence.selectExpr(
        "count_if(sentence IS NULL) AS n_firms",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts),
        "count(sentence) AS n_rows",
    )


def missed_markup(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return exhibits detected as markup only in lenient mode, with their text and the record count in each mode."""

    def count_records(text_col: str) -> Column:
        records = keywords.kept_sentences(rules.splitter(col(text_col)), rules)
        return (
            when(keywords.has_loan_keyword(text_col, rules), F.size(records))
            .otherwise(0)
            .cast("bigint")
        )

    decoded = compute_once(filter_exhibits(files), decoded=decode_utf8(col("content")))
    lenient_only = decoded.filter(
        ~is_markup("decoded") & is_markup("decoded", lenient=True)
    )
    return lenient_only.withColumn("text", remove_markup("decoded")).select(
        *FILE_KEY,
        "text",
        count_records("decoded").alias("n_strict"),
        count_records("text").alias("n_lenient"),
    )


def date_coverage(
    files: DataFrame, rules: Rules = DEFAULT_RULES, target: float = DATE_COVERAGE_TARGET
) -> DataFrame:
    """Compute the date search window's recall against a full-text search, per filing year and overall ('all')."""
    documents = loan_exhibits(files, rules).select(
        ids.filing_period().alias("year"),
        dates.has_date_phrase(dates.opening_text("text", rules), rules).alias(
            "in_header"
        ),
        dates.has_date_phrase("text", rules).alias("anywhere"),
    )
    period_rows = documents.selectExpr(
        "explode(array(year, 'all')) AS period", "in_header", "anywhere"
    )
    total_row = constant_table(files.sparkSession, [("all",)], "period string")
    coverage = try_divide("n_in_header", "n_anywhere")
    return (
        period_rows.unionByName(total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            count("anywhere").alias("n_documents"),
            count_if("in_header").alias("n_in_header"),
            count_if("anywhere").alias("n_anywhere"),
        )
        .withColumns({"coverage": coverage, "meets_target": coverage >= target})
    )


def date_phrase_verdicts(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare raw date phrases with effective dates, and count loan exhibits and records per `verdict`."""
    documents = loan_exhibits(files, rules).select(
        dates.extract_date_phrase("text", rules).alias("phrase"),
        get(dates.extract_effective_dates("text", rules), 0).alias("announced"),
        F.size(keywords.kept_sentences(rules.splitter(col("text")), rules)).alias(
            "n_records"
        ),
    )
    checks = {
        "no_date": "phrase = '' AND announced IS NULL",
        "iso_only": "phrase = ''",
        "not_a_date": "written IS NULL",
        "agree": "written = announced",
    }
    verdict = first_true(
        {name: expr(check) for name, check in checks.items()}, otherwise="disagree"
    )
    return (
        documents.withColumn("written", dates.parse_written_date("phrase"))
        .groupBy(verdict.alias("verdict"))
        .agg(count("*").alias("n_documents"), F.sum("n_records").alias("n_records"))
    )


def missed_date_anchors(
    files: DataFrame, rules: Rules = DEFAULT_RULES, n_words: int = 3
) -> DataFrame:
    """Group loan exhibits without a date phrase by `lead_in`, the words preceding their first date."""
    undated = loan_exhibits(files, rules).filter(
        ~dates.has_date_phrase(dates.opening_text("text", rules), rules)
    )
    with_lead_in = compute_once(
        undated, lead_in=dates.words_before_date("text", rules, n_words)
    )
    n_records = F.size(keywords.kept_sentences(rules.splitter(col("text")), rules))
    return (
        with_lead_in.filter("lead_in IS NOT NULL")
        .withColumn("n_records", n_records)
        .groupBy("lead_in")
        .agg(
            count("*").alias("n_documents"),
            count_distinct("folder_cik").alias("n_firms"),
            F.sum("n_records").alias("n_records"),
        )
    )


def name_status(records: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Return the dataset row count and name file match `status` for each firm with records."""
    firms = records.groupBy(col("folder_cik").alias("firm_id")).agg(
        count_distinct("sentence").alias("n_rows")
    )
    names = get_first_name_per_cik(name_lines)
    exact_keys = names.selectExpr(
        "cik AS firm_id", "if(company_name IS NULL, 'blank_name', 'matched') AS exact"
    )
    unpadded_keys = names.select(
        ids.strip_leading_zeros("cik").alias("unpadded"),
        lit("padding_differs").alias("loose"),
    ).distinct()
    exact_joined = firms.join(exact_keys, "firm_id", "left").withColumn(
        "unpadded", ids.strip_leading_zeros("firm_id")
    )
    joined = lookup(exact_joined, unpadded_keys, "unpadded")
    return joined.selectExpr(
        "firm_id", "n_rows", "coalesce(exact, loose, 'absent') AS status"
    )


def sample_for_review(
    records: DataFrame, name_lines: DataFrame, size: int
) -> DataFrame:
    """Return a stratified sample of up to `size` dated and `size` undated rows, hash-ordered for reproducibility."""
    deduplicated = deduplicate_records(records).withColumnRenamed(
        "folder_cik", "firm_id"
    )
    strata = deduplicated.withColumn(
        "stratum", expr("if(effective_date = '', 'undated', 'dated')")
    )
    order = [
        md5(concat_ws("|", "firm_id", "sentence")),
        col("firm_id"),
        col("sentence"),
    ]
    sample = top_per_group(strata, ["stratum"], order, size, "sample_no")
    return attach_names(sample, name_lines).select(
        "stratum", "sample_no", *DATASET_COLUMNS
    )
