"""Test jobs against hand-computed expected rows, using a small synthetic archive for each job."""

import pytest

from clausemill.plans import JOBS
from tests.support import (
    BASE_TIMESTAMP,
    make_attachment_row,
    make_filing_id,
    format_accession_number,
    make_loan_attachment_row,
    collect_sorted_rows,
)

F04 = make_filing_id(2004)
F05 = make_filing_id(2005)
FORM_FILENAME = "0001-(8-K)_form.htm"

OPENING_SENTENCE = "Credit Agreement dated as of May 1, 2004."
SUPPLY_CHAIN_SENTENCE = (
    "The Borrower shall keep its supply chain free from any interruption."
)
VENDOR = "Each vendor shall deliver to the Borrower before the end of the month."
CUSTOMER_SENTENCE = "No customer has ever complained about the manners of the Borrower."
NO_KEYWORD_SENTENCE = (
    "The Borrower shall pay interest on the last day of every quarter."
)
SHORT_SENTENCE = "Mind the supply chain."
ELLIPSIS_SENTENCE = (
    "The supply chain of the Borrower is described at length...and then some more."
)
TABLE_NOISE_SENTENCE = (
    "The supply chain of the Borrower is described on page 4 of the report."
)


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a job on the given attachments and other tables and collects its sorted rows."""
    return lambda job_name, *attachments, **other_tables: collect_sorted_rows(
        JOBS[job_name](spark, tables(attachments=attachments, **other_tables))
    )


def test_scan_firms(run):
    assert run(
        "scan_firms",
        make_attachment_row(7, F04, "a.txt", "é"),
        make_attachment_row(7, F04, "lost.htm", None),
        make_attachment_row(7, F04, "old/a.txt", "abc"),
        make_attachment_row(7, format_accession_number(F04), "a.jpg", "abcde"),
        make_attachment_row("007", F04, "a.txt", "a"),
        make_attachment_row(8, F04, FORM_FILENAME, "abcd"),
        make_attachment_row(9, F04, "lost.pdf", None),
        *(
            make_attachment_row(folder, F04, "a.txt", "a")
            for folder in ("tmp", "7_old", "7\n", "٧", "")
        ),
    ) == [("007", 1, 1, 1, 1), ("7", 2, 4, 2, 10), ("8", 1, 1, 0, 4), ("9", 1, 1, 0, 0)]


def test_scan_attachments(run):
    role_and_year_by_file = {
        (F04, f"{format_accession_number(F04)}.txt"): ("envelope_copy", 2004),
        (F04, FORM_FILENAME): ("main_form", 2004),
        (F04, "0001-(8-k)_form.txt"): ("main_form", 2004),
        (F04, "0001-(8-K_A)_amended.htm"): ("exhibit", 2004),
        (F04, "8-K.htm"): ("exhibit", 2004),
        (format_accession_number(F05), "a.txt"): ("exhibit", 2005),
        (F05[1:], "a.txt"): ("exhibit", None),
        ("(8-K)", "(8-K).txt"): ("main_form", None),
    }
    excluded_rows = [
        make_attachment_row(1, F04, filename, "x")
        for filename in ("a.HTM", "a.html", "a.txt.pdf", "atxt", "old/a.txt")
    ]
    included_rows = [
        make_attachment_row(1, *key, None) for key in role_and_year_by_file
    ]
    expected = [
        ("1", *key, role, "_".join(key), year)
        for key, (role, year) in role_and_year_by_file.items()
    ]
    assert run(
        "scan_attachments",
        *included_rows,
        *excluded_rows,
        make_attachment_row("tmp", F04, "a.txt", "x"),
    ) == sorted(expected)


def test_drop_envelope_copy(run):
    accession_number = format_accession_number(F04)
    envelope_copies = [
        (F04, f"{F04}.txt"),
        (F04, f"{accession_number}.txt"),
        (accession_number, f"{F04}.txt"),
        (accession_number, f"{accession_number}.htm"),
    ]
    near_misses = [
        (F04, filename)
        for filename in (
            f"{F05}.txt",
            f"{F04[1:]}.txt",
            f"{F04}_1.txt",
            f"{F04}.hdr.txt",
        )
    ]
    attachments = [
        make_attachment_row(1, *key, "x") for key in envelope_copies + near_misses
    ]
    assert run("drop_envelope_copy", *attachments) == sorted(
        ("1", *key) for key in near_misses
    )


def test_extraction_log_reports_first_matching_outcome(run):
    expected = {
        make_attachment_row("tmp", F04, FORM_FILENAME, None): ("not_listed", 0, 0),
        make_loan_attachment_row(1, F04, "a.HTM", SUPPLY_CHAIN_SENTENCE): (
            "not_listed",
            0,
            0,
        ),
        make_attachment_row(1, "(8-K)", "(8-K).txt", None): ("main_form", 0, 0),
        make_loan_attachment_row(1, F04, FORM_FILENAME, SUPPLY_CHAIN_SENTENCE): (
            "main_form",
            0,
            0,
        ),
        make_attachment_row(1, F04, f"{F04}.txt", None): ("envelope_copy", 0, 0),
        make_loan_attachment_row(1, F05, f"{F05}.txt", SUPPLY_CHAIN_SENTENCE): (
            "envelope_copy",
            0,
            0,
        ),
        make_attachment_row(1, F04, "lost.htm", None): ("unreadable", 0, 0),
        make_attachment_row(1, F04, "nothing.txt", b""): ("empty", 0, 0),
        make_attachment_row(1, F04, "invalid.txt", b"\xff"): ("empty", 0, 0),
        make_attachment_row(1, F04, "image.htm", "<html><img alt=loan></html>"): (
            "empty",
            0,
            0,
        ),
        make_attachment_row(1, F04, "blank.txt", " "): ("no_loan_word", 0, 0),
        make_attachment_row(1, F04, "news.txt", SUPPLY_CHAIN_SENTENCE): (
            "no_loan_word",
            0,
            0,
        ),
        make_loan_attachment_row(
            1, F04, "quiet.txt", NO_KEYWORD_SENTENCE, SHORT_SENTENCE, ELLIPSIS_SENTENCE
        ): ("no_sentences", 0, 0),
        make_loan_attachment_row(1, F05, "a.htm", SUPPLY_CHAIN_SENTENCE, VENDOR): (
            "only_repeats",
            2,
            0,
        ),
        make_loan_attachment_row(1, F04, "a.txt", SUPPLY_CHAIN_SENTENCE, VENDOR): (
            "written",
            2,
            1,
        ),
        make_loan_attachment_row(
            1, F04, "b.htm", SUPPLY_CHAIN_SENTENCE, SUPPLY_CHAIN_SENTENCE
        ): ("written", 1, 1),
        make_loan_attachment_row(2, F05, "a.htm", SUPPLY_CHAIN_SENTENCE, VENDOR): (
            "written",
            2,
            2,
        ),
    }
    assert run("extraction_log", *expected) == sorted(
        (*attachment[:3], *outcome) for attachment, outcome in expected.items()
    )


def test_run_totals_decrease_at_each_stage(run):
    [totals] = run(
        "run_totals",
        make_loan_attachment_row("tmp", F04, "a.txt", SUPPLY_CHAIN_SENTENCE),
        *(
            make_loan_attachment_row(1, F04, filename, SUPPLY_CHAIN_SENTENCE)
            for filename in (FORM_FILENAME, f"{F04}.txt", "a.pdf", "b.txt")
        ),
        make_attachment_row(1, F04, "news.txt", SUPPLY_CHAIN_SENTENCE),
        make_loan_attachment_row(
            1,
            F04,
            "a.txt",
            SHORT_SENTENCE,
            NO_KEYWORD_SENTENCE,
            ELLIPSIS_SENTENCE,
            SUPPLY_CHAIN_SENTENCE,
            SUPPLY_CHAIN_SENTENCE,
            VENDOR,
        ),
        make_loan_attachment_row(2, F04, "a.txt", SUPPLY_CHAIN_SENTENCE),
        make_attachment_row(2, F04, "lost.txt", None),
        make_loan_attachment_row(3, F04, FORM_FILENAME, SUPPLY_CHAIN_SENTENCE),
        make_loan_attachment_row(4, F04, "a.pdf", SUPPLY_CHAIN_SENTENCE),
    )
    assert totals[:3] == (4, 5, 3)
    assert totals[3:] == (11, 7, 6, 5, 4, 3)


def test_dedup_in_filing(run):
    assert run(
        "dedup_in_filing",
        make_loan_attachment_row(
            1, F04, "a.txt", SUPPLY_CHAIN_SENTENCE, VENDOR, dated="May 1, 2004"
        ),
        make_loan_attachment_row(
            1, F04, "b.htm", SUPPLY_CHAIN_SENTENCE, dated="May 2, 2004"
        ),
        make_loan_attachment_row(
            1,
            F04,
            "C.htm",
            SUPPLY_CHAIN_SENTENCE,
            SUPPLY_CHAIN_SENTENCE,
            SUPPLY_CHAIN_SENTENCE.upper(),
            dated="May 3, 2004",
        ),
        make_loan_attachment_row(
            1, F05, "a.txt", SUPPLY_CHAIN_SENTENCE, dated="May 4, 2005"
        ),
        make_attachment_row(2, F04, "a.txt", f"A loan. {SUPPLY_CHAIN_SENTENCE}"),
    ) == [
        ("1", F04, VENDOR, f"{F04}_a.txt", "May 1, 2004", 1),
        ("1", F04, SUPPLY_CHAIN_SENTENCE.upper(), f"{F04}_C.htm", "May 3, 2004", 1),
        ("1", F04, SUPPLY_CHAIN_SENTENCE, f"{F04}_C.htm", "May 3, 2004", 3),
        ("1", F05, SUPPLY_CHAIN_SENTENCE, f"{F05}_a.txt", "May 4, 2005", 1),
        ("2", F04, SUPPLY_CHAIN_SENTENCE, f"{F04}_a.txt", "", 1),
    ]


def test_dedup_joint_filings(run):
    assert run(
        "dedup_joint_filings",
        make_loan_attachment_row(
            9, F04, "a.txt", SUPPLY_CHAIN_SENTENCE, VENDOR, dated="May 9, 2004"
        ),
        make_loan_attachment_row(
            10,
            F04,
            "a.txt",
            SUPPLY_CHAIN_SENTENCE,
            SUPPLY_CHAIN_SENTENCE,
            dated="May 10, 2004",
        ),
        make_loan_attachment_row(10, F04, "b.txt", SUPPLY_CHAIN_SENTENCE),
    ) == [
        (F04, "a.txt", VENDOR, "May 9, 2004", 1, "9"),
        (F04, "a.txt", SUPPLY_CHAIN_SENTENCE, "May 10, 2004", 2, "10,9"),
        (F04, "b.txt", SUPPLY_CHAIN_SENTENCE, "May 1, 2004", 1, "10"),
    ]


def test_explode_submissions(run):
    tags = (
        "\n<TYPE> 8-K \n<TYPE>second\n<SEQUENCE>01\n<FILENAME>a.htm\n<DESCRIPTION> \n"
    )
    expected_by_block = {
        f"{tags}<TEXT>\n\n body\n\n</TEXT>\n": ("8-K", 1, "a.htm", None, "\n body\n"),
        "\n<SEQUENCE>2b\n<TEXT>\n<TYPE>EX-9\n</TEXT>": (
            None,
            None,
            None,
            None,
            "<TYPE>EX-9",
        ),
        "<TYPE>EX-1\n<TEXT>one</TEXT><TEXT>two</TEXT>after": (
            "EX-1",
            None,
            None,
            None,
            "one</TEXT><TEXT>two",
        ),
        "\n <TYPE>indented\n<SEQUENCE>1234567890\n<DESCRIPTION>No end\n<TEXT>cut": (
            None,
            None,
            None,
            "No end",
            None,
        ),
        "<TEXT>\n</TEXT>": (None, None, None, None, ""),
    }
    closed_documents = "".join(
        f"<DOCUMENT>{block}</DOCUMENT>\n" for block in expected_by_block
    )
    raw_submission = f"</DOCUMENT><document><TEXT>x</TEXT></document>{closed_documents}<DOCUMENT>\n<TYPE>EX-4\n<TEXT>unclosed</TEXT>"
    envelopes = [
        ("1/a.txt", "1", raw_submission, BASE_TIMESTAMP),
        ("2/a.txt", "2", raw_submission, BASE_TIMESTAMP),
        ("3/a.txt", "3", None, BASE_TIMESTAMP),
    ]
    assert run("explode_submissions", envelopes=envelopes) == [
        (f"{firm_id}/a.txt", position, firm_id, *fields)
        for firm_id in "12"
        for position, fields in enumerate(expected_by_block.values(), 1)
    ]


def test_sentence_context(run):
    standalone_sentence = (
        "Under this loan each vendor shall deliver before the end of the month."
    )
    attachments = make_loan_attachment_row(
        1,
        F04,
        "a.txt",
        SUPPLY_CHAIN_SENTENCE,
        SHORT_SENTENCE,
        SUPPLY_CHAIN_SENTENCE,
        ELLIPSIS_SENTENCE,
        VENDOR,
    ), make_attachment_row(1, F04, "b.txt", standalone_sentence)
    assert [row[2:] for row in run("sentence_context", *attachments)] == [
        ("a.txt", 2, OPENING_SENTENCE, SUPPLY_CHAIN_SENTENCE, SHORT_SENTENCE),
        ("a.txt", 6, ELLIPSIS_SENTENCE, VENDOR, None),
        ("b.txt", 1, None, standalone_sentence, None),
    ]


def test_extract_missed_markup(run):
    body = f"<p>A loan.</p><p>{SUPPLY_CHAIN_SENTENCE}</p><p>{VENDOR}</p>"
    pages = {
        "attributes.htm": f'<html\nlang="en">{body}',
        "doctype.txt": f'<!DOCTYPE HTML><p class="loan">{SUPPLY_CHAIN_SENTENCE}</p>',
        "fragment.htm": body,
        "lost.htm": None,
        "recognized.htm": f"<!doctype html><html>{body}",
        FORM_FILENAME: f'<html lang="en">{body}',
    }
    attachments = [make_attachment_row(1, F04, *page) for page in pages.items()]
    assert [row[2:] for row in run("extract_missed_markup", *attachments)] == [
        ("attributes.htm", f"A loan. {SUPPLY_CHAIN_SENTENCE} {VENDOR}", 1, 2),
        ("doctype.txt", SUPPLY_CHAIN_SENTENCE, 1, 0),
    ]


def test_compare_keyword_rules(run):
    attachments = make_loan_attachment_row(
        1,
        F04,
        "a.txt",
        SUPPLY_CHAIN_SENTENCE,
        SUPPLY_CHAIN_SENTENCE,
        CUSTOMER_SENTENCE,
        ELLIPSIS_SENTENCE,
        SHORT_SENTENCE,
        VENDOR,
    ), make_loan_attachment_row(1, "draft", "a.txt", NO_KEYWORD_SENTENCE)
    assert run("compare_keyword_rules", *attachments) == [
        ("2004", 2, 3, 1, 1, 2 / 6),
        ("unknown", 0, 0, 0, 2, None),
    ]


def test_noise_rule_ablation(run):
    table_and_dots = (
        "The supply chain of the Borrower is described on page 4...and then some more."
    )
    legal = "The motion for authority to pay the supply chain was granted today."
    definition = '"Network" means the whole supply chain of the Borrower and its group.'
    list_and_page_number = (
        "(b) the supply chain of the Borrower and all of its subsidiaries 12"
    )
    assert run(
        "noise_rule_ablation",
        make_loan_attachment_row(
            1,
            F04,
            "a.txt",
            ELLIPSIS_SENTENCE,
            ELLIPSIS_SENTENCE,
            TABLE_NOISE_SENTENCE,
            table_and_dots,
            SUPPLY_CHAIN_SENTENCE,
            "Wait...and see.",
            list_and_page_number,
        ),
        make_loan_attachment_row(2, F04, "a.txt", ELLIPSIS_SENTENCE, legal, definition),
    ) == [
        ("definition", 1, 1, 1, 1),
        ("dots", 4, 3, 3, 2),
        ("garbage", 0, 0, 0, 0),
        ("legal", 1, 1, 1, 1),
        ("list", 1, 1, 0, 0),
        ("page_number", 1, 0, 0, 0),
        ("table", 2, 2, 1, 1),
    ]


def test_min_length_sweep(run):
    assert (len(SHORT_SENTENCE), len(SUPPLY_CHAIN_SENTENCE), len(VENDOR)) == (
        22,
        68,
        70,
    )
    attachments = make_loan_attachment_row(
        1,
        F04,
        "a.txt",
        SHORT_SENTENCE,
        SUPPLY_CHAIN_SENTENCE,
        SUPPLY_CHAIN_SENTENCE,
        VENDOR,
        ELLIPSIS_SENTENCE,
        NO_KEYWORD_SENTENCE,
    ), make_loan_attachment_row(2, F04, "a.txt", SHORT_SENTENCE)
    expected_counts = [(4, 2)] * 3 + [(2, 1)] * 4 + [(1, 1)] + [(0, 0)] * 13
    assert run("min_length_sweep", *attachments) == [
        (10 * step, *counts) for step, counts in enumerate(expected_counts)
    ]


def test_keyword_candidates(run):
    sentence_counts_by_word = {
        "copper": (10, 5),
        "zinc": (6, 6),
        "lead": (5, 5),
        "coal": (5, 10),
    }
    sentence_counts_by_word |= {
        "ore": (10, 5),
        "gold": (4, 5),
        "iron": (10, 4),
        "goods": (10, 5),
    }

    def make_sentence(subject, subject_index, sentence_index):
        words = ", ".join(
            f"{word}/{word.upper()}"
            for word, counts in sentence_counts_by_word.items()
            if sentence_index < counts[subject_index]
        )
        return f"Our {subject} has {words}, so we all do say in lot {sentence_index} of it."

    sentences = [
        make_sentence(subject, subject_index, n)
        for subject_index, subject in enumerate(["supply chain", "inn"])
        for n in range(10)
    ]
    assert run(
        "keyword_candidates",
        make_loan_attachment_row(1, F04, "a.txt", *sentences),
        make_loan_attachment_row(2, F04, "a.txt", *sentences),
    ) == [
        ("coal", 4, 5, 10, 0.5),
        ("copper", 1, 10, 5, 2),
        ("lead", 2, 5, 5, 1),
        ("zinc", 3, 6, 6, 1),
    ]


def test_rule_accuracy(run):
    labeled_sentences = [
        (SUPPLY_CHAIN_SENTENCE, True),
        (SUPPLY_CHAIN_SENTENCE, True),
        (SUPPLY_CHAIN_SENTENCE, False),
        (VENDOR, True),
        (VENDOR, None),
        (SHORT_SENTENCE, True),
    ]
    labeled_sentences += [
        (CUSTOMER_SENTENCE, False),
        (ELLIPSIS_SENTENCE, False),
        (NO_KEYWORD_SENTENCE, False),
        (None, True),
        (TABLE_NOISE_SENTENCE, False),
        (TABLE_NOISE_SENTENCE, True),
    ]
    reviews = [
        (review_id, "1", *labeled_sentence, BASE_TIMESTAMP)
        for review_id, labeled_sentence in enumerate(labeled_sentences)
    ]
    assert run("rule_accuracy", sentence_reviews=[*reviews, reviews[-1]]) == [
        ("basic", 2, 2, 1, 1, 2 / 4, 2 / 3),
        ("full", 2, 0, 1, 3, 1, 2 / 3),
        ("keywords", 3, 1, 0, 2, 3 / 4, 1),
    ]
