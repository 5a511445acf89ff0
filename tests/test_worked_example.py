"""Test jobs on a small synthetic archive, with expected results computed by hand to be independent of any SQL."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from clausemill.plans import JOBS
from tests.support import (
    BASE_TIMESTAMP,
    make_attachment_row,
    make_document,
    make_envelope_row,
    make_filing_id,
    format_accession_number,
    make_loan_attachment_row,
    collect_sorted_rows,
    make_submission,
    write_tables,
)

F04 = make_filing_id(2004)
F05 = make_filing_id(2005)
F07 = make_filing_id(2007)
JOINT = make_filing_id(2004, 2)
LOST = make_filing_id(2008)
SUPPLY_CHAIN_SENTENCE = (
    "The Borrower shall keep its supply chain free from any interruption."
)
VENDOR = "Each vendor shall deliver to the Borrower before the end of the month."
CLIENT_SENTENCE = "No client may purchase or ship anything while a default continues."
HAULIER_SENTENCE = (
    "Each haulier shall deliver to the Borrower before the end of the month."
)
MAY_04 = date(2004, 5, 1)
JUNE_05 = date(2005, 6, 1)
JULY_07 = date(2007, 7, 1)
TXT = "0002-(EX-10.1)_a.txt"
HTM = "0003-(EX-10.2)_b.htm"
LATER_HTM = "0004-(EX-4)_c.htm"
EXHIBIT = make_document("EX", 1, "a", "x")


def make_filing_index_row(firm_id, filing_id, company_name, filing_date):
    return (
        f"data/{firm_id}/{format_accession_number(filing_id)}.txt",
        str(firm_id),
        company_name,
        "8-K",
        filing_date,
    )


TABLES = {
    "attachments": [
        make_loan_attachment_row(1, F04, TXT, SUPPLY_CHAIN_SENTENCE, VENDOR),
        make_loan_attachment_row(1, F04, LATER_HTM, SUPPLY_CHAIN_SENTENCE),
        make_loan_attachment_row(
            1, F04, HTM, SUPPLY_CHAIN_SENTENCE, SUPPLY_CHAIN_SENTENCE
        ),
        make_loan_attachment_row(
            1,
            F05,
            HTM,
            "It amends the loan made as of May 1, 2004.",
            VENDOR,
            SUPPLY_CHAIN_SENTENCE.upper(),
            dated="June 1, 2005",
        ),
        make_loan_attachment_row(
            1,
            F07,
            HTM,
            "It amends the loan made as of June 1, 2005.",
            VENDOR,
            CLIENT_SENTENCE,
            dated="July 1, 2007",
        ),
        make_loan_attachment_row(
            2,
            JOINT,
            TXT,
            SUPPLY_CHAIN_SENTENCE,
            HAULIER_SENTENCE,
            dated="the spring of 2004",
        ),
        make_attachment_row(
            "03", JOINT, TXT, f"A loan without a date. {SUPPLY_CHAIN_SENTENCE}"
        ),
        make_loan_attachment_row(2, JOINT, "0001-(8-K)_form.htm", CLIENT_SENTENCE),
        make_loan_attachment_row("tmp", F04, TXT, CLIENT_SENTENCE),
    ],
    "firm_map": [
        (2, "1", "LATER NAME", None),
        (1, "1", "ONE INC", None),
        (3, "2", "", None),
        (4, "3", "THREE", None),
    ],
    "envelopes": [
        make_envelope_row(
            1,
            F04,
            make_submission(
                F04, *[EXHIBIT] * 3, filers=[("0000000001", "ONE", "S [3300]")]
            ),
        ),
        make_envelope_row(
            1,
            F05,
            make_submission(
                F05, *[EXHIBIT] * 2, filers=[("0000000001", "UNO", "T [1000]")]
            ),
        ),
        make_envelope_row(1, F07, make_submission(F07, count=1)),
        make_envelope_row(
            2,
            LOST,
            make_submission(
                LOST, filers=[("0000000009", "NINE", ""), ("0000000008", "EIGHT", "")]
            ),
        ),
    ],
    "filing_index": [
        make_filing_index_row(1, F04, "Old Name", date(2004, 5, 4)),
        make_filing_index_row(1, F04, "Corrected Name", date(2004, 5, 9)),
        make_filing_index_row(1, F05, "Earlier Name", date(2004, 5, 2)),
        make_filing_index_row(2, LOST, "Two", date(2008, 1, 1)),
        make_filing_index_row(3, LOST, "Three", None),
    ],
    "exhibit_links": [
        (f"https://host.example/data/1/{F04}/b.htm#top", BASE_TIMESTAMP),
        (f"data/1/{F04}/b.htm", BASE_TIMESTAMP),
    ],
    "keyword_terms": [("wider", "party", "haulier"), ("narrower", "noise", "VENDOR")],
    "contract_reviews": [
        (1, "1", F04, HTM, False, BASE_TIMESTAMP),
        *((2 + n, "1", F04, TXT, n > 0, BASE_TIMESTAMP) for n in (0, 0, 1)),
    ],
    "sentence_reviews": [
        (
            1,
            "9",
            CLIENT_SENTENCE.replace(" client", "  “client”"),
            False,
            BASE_TIMESTAMP,
        ),
        (2, "1", VENDOR, None, BASE_TIMESTAMP),
    ],
    "date_reviews": [
        (1, "1", F04, TXT, None, BASE_TIMESTAMP),
        (2, "1", F04, TXT, MAY_04, BASE_TIMESTAMP),
        (3, "1", F05, HTM, None, BASE_TIMESTAMP),
        (4, "2", JOINT, TXT, date(2004, 3, 20), BASE_TIMESTAMP),
        (5, "03", JOINT, TXT, date(2004, 3, 21), BASE_TIMESTAMP),
    ],
}

EXPECTED = {
    "firm_contract_sentences": [
        ("1", "ONE INC", f"{F04}_{HTM}", "May 1, 2004", SUPPLY_CHAIN_SENTENCE),
        ("1", "ONE INC", f"{F04}_{TXT}", "May 1, 2004", VENDOR),
        ("1", "ONE INC", f"{F05}_{HTM}", "June 1, 2005", SUPPLY_CHAIN_SENTENCE.upper()),
        ("1", "ONE INC", f"{F07}_{HTM}", "July 1, 2007", CLIENT_SENTENCE),
        ("2", "unknown", f"{JOINT}_{TXT}", "the spring of 2004", SUPPLY_CHAIN_SENTENCE),
        ("03", "unknown", f"{JOINT}_{TXT}", "", SUPPLY_CHAIN_SENTENCE),
    ],
    "apply_reviews": [
        (
            "1",
            "ONE INC",
            f"{F04}_{LATER_HTM}",
            "2004-05-01",
            SUPPLY_CHAIN_SENTENCE,
            "rule",
        ),
        ("1", "ONE INC", f"{F04}_{TXT}", "2004-05-01", VENDOR, "review"),
        (
            "1",
            "ONE INC",
            f"{F05}_{HTM}",
            "unknown",
            SUPPLY_CHAIN_SENTENCE.upper(),
            "review",
        ),
        (
            "2",
            "unknown",
            f"{JOINT}_{TXT}",
            "2004-03-20",
            SUPPLY_CHAIN_SENTENCE,
            "review",
        ),
        (
            "03",
            "unknown",
            f"{JOINT}_{TXT}",
            "2004-03-21",
            SUPPLY_CHAIN_SENTENCE,
            "review",
        ),
    ],
    "date_rule_accuracy": [
        *(
            ("phrase", scope, 1, 1, 1, 1, 0, 1 / 3, 1 / 3)
            for scope in ("header", "whole_text")
        ),
        *(
            ("iso", scope, 1, 0, 2, 1, 0, 1 / 2, 1 / 3)
            for scope in ("header", "whole_text")
        ),
    ],
    "amendment_chains": [
        *(
            ("1", F04, filename, MAY_04, None, f"{F04}_{filename}", 0)
            for filename in (TXT, HTM, LATER_HTM)
        ),
        ("1", F05, HTM, JUNE_05, f"{F04}_{HTM}", f"{F04}_{HTM}", 1),
        ("1", F07, HTM, JULY_07, f"{F05}_{HTM}", f"{F04}_{HTM}", 2),
    ],
    "amendment_changes": [
        ("1", F05, HTM, SUPPLY_CHAIN_SENTENCE.lower(), f"{F04}_{HTM}", "repeated"),
        ("1", F05, HTM, VENDOR.lower(), f"{F04}_{HTM}", "new"),
        ("1", F07, HTM, SUPPLY_CHAIN_SENTENCE.lower(), f"{F05}_{HTM}", "omitted"),
        ("1", F07, HTM, VENDOR.lower(), f"{F05}_{HTM}", "repeated"),
        ("1", F07, HTM, CLIENT_SENTENCE.lower(), f"{F05}_{HTM}", "new"),
    ],
    "firm_year_panel": [
        ("1", 2004, 3, 4, 1, 0, 3, 2),
        ("1", 2005, 1, 2, 1, 0, 1, 1),
        ("1", 2006, 0, 0, 0, 0, 0, 0),
        ("1", 2007, 1, 2, 1, 1, 0, 1),
        *((firm_id, 2004, 1, 1, 0, 0, 1, 1) for firm_id in ("2", "03")),
    ],
    "industry_trends": [
        ("1000", "2004", 1, 3, 3, 1.0),
        *(
            (industry, year, 1, 1, 1, 1.0)
            for industry in ("1000", "all")
            for year in ("2005", "2007")
        ),
        ("1000", "all", 1, 5, 5, 1.0),
        *(("unknown", period, 2, 2, 2, 1.0) for period in ("2004", "all")),
        ("all", "2004", 3, 5, 5, 1.0),
        ("all", "all", 3, 7, 7, 1.0),
    ],
    "boilerplate_clauses": [(SUPPLY_CHAIN_SENTENCE.lower(), 3, 3, 6, 2004, 2005)],
    "clause_history": [
        (
            "1",
            SUPPLY_CHAIN_SENTENCE,
            3,
            date(2004, 5, 4),
            date(2004, 5, 4),
            f"{F04}_{HTM}",
        ),
        ("1", VENDOR, 3, date(2004, 5, 2), date(2004, 5, 4), f"{F05}_{HTM}"),
        (
            "1",
            SUPPLY_CHAIN_SENTENCE.upper(),
            1,
            date(2004, 5, 2),
            date(2004, 5, 2),
            f"{F05}_{HTM}",
        ),
        ("1", CLIENT_SENTENCE, 1, None, None, f"{F07}_{HTM}"),
        *(
            (firm_id, SUPPLY_CHAIN_SENTENCE, 1, None, None, f"{JOINT}_{TXT}")
            for firm_id in ("2", "03")
        ),
    ],
    "disclosure_lag": [
        *(
            ("1", F04, filename, MAY_04, date(2004, 5, 4), 3)
            for filename in (TXT, HTM, LATER_HTM)
        ),
        ("1", F05, HTM, JUNE_05, date(2004, 5, 2), -395),
        ("1", F07, HTM, JULY_07, None, None),
    ],
    "name_at_effective_date": [
        *(
            ("1", F04, filename, MAY_04, "Earlier Name", date(2004, 5, 2))
            for filename in (TXT, HTM, LATER_HTM)
        ),
        ("1", F05, HTM, JUNE_05, "Corrected Name", date(2004, 5, 9)),
        ("1", F07, HTM, JULY_07, "Corrected Name", date(2004, 5, 9)),
    ],
    "firm_identity": [
        ("1", f"1/{format_accession_number(F04)}.txt", "1", "ONE", "header"),
        ("2", f"2/{format_accession_number(LOST)}.txt", "9", "NINE", "header"),
        ("03", None, "3", "THREE", "map"),
    ],
    "reconcile_filings": [
        (f"1/{format_accession_number(F04)}.txt", 3, 3, 3, "ok"),
        (f"1/{format_accession_number(F05)}.txt", 2, 2, 1, "files_missing"),
        (f"1/{format_accession_number(F07)}.txt", 1, 0, 1, "count_mismatch"),
        (f"2/{format_accession_number(LOST)}.txt", 0, 0, 0, "not_unpacked"),
    ],
    "download_gaps": [
        ("2", LOST, date(2008, 1, 1), "not_unpacked"),
        ("3", LOST, None, "not_downloaded"),
    ],
    "contract_id_short": [("1", F04, "b.htm", f"{F04}_b", 2, HTM)],
    "prefer_txt": [
        ("1", F04, TXT, "txt", 2),
        *(("1", filing_id, HTM, "htm", 0) for filing_id in (F05, F07)),
        *((firm_id, JOINT, TXT, "txt", 0) for firm_id in ("2", "03")),
    ],
    "rule_set_trials": [("narrower", 5, 0, 1), ("wider", 7, 1, 0)],
    "keyword_pairs": [
        ("vendor", "deliver", 3, 1, 10 / 3),
        ("client", "purchase", 1, 1, 10.0),
        ("client", "ship", 1, 1, 10.0),
    ],
    "qc_name_coverage": [
        ("1", 4, "matched", 1 / 3),
        ("2", 1, "blank_name", 1 / 3),
        ("03", 1, "padding_differs", 1 / 3),
    ],
    "qc_date_phrases": [("agree", 5, 8), ("no_date", 1, 1), ("not_a_date", 1, 1)],
    "qc_date_coverage": [
        ("2004", 5, 4, 4, 1.0, True),
        *((year, 1, 1, 1, 1.0, True) for year in ("2005", "2007")),
        ("all", 7, 6, 6, 1.0, True),
    ],
}
EXPECTED_ROW_SUBSETS = {
    "keyword_yield": [
        ("vendor", "party", 3, 1, 3),
        ("ship", "operational", 1, 1, 0),
        ("supply", "operational", 6, 3, 0),
    ],
    "filing_catalog": [
        (
            "1",
            F04,
            LATER_HTM,
            format_accession_number(F04),
            2004,
            1,
            4,
            "EX-4",
            4,
            False,
            "htm",
        ),
        (
            "2",
            JOINT,
            TXT,
            format_accession_number(JOINT),
            2004,
            2,
            2,
            "EX-10.1",
            10,
            True,
            "txt",
        ),
    ],
}

PADDING = "and whatever else the lenders and their agents may ask for"
NOISE_CASES = {
    "noise_legal": ("Motion for order", f"Motion for authority to pay {PADDING}."),
    "noise_table": ("Page 4 of it.", f"The total 1,000 is due {PADDING}."),
    "noise_list": ("(a) taxes;", f"(b) duties {PADDING};"),
    "noise_dots": ("Fees...x", f"Definitions {PADDING}.....x"),
    "noise_page_number": ("The fees 12", f"The costs {PADDING} 13"),
    "noise_garbage": ("* * *", "$1,000; " * 9 + "%"),
    "noise_definition": (
        '"Fee" means it.',
        f'"Costs" shall include all duties {PADDING}.',
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    example_dir = write_tables(tmp_path_factory.mktemp("example"), **TABLES)
    sentences = [
        SUPPLY_CHAIN_SENTENCE,
        *(sentence for pair in NOISE_CASES.values() for sentence in pair),
    ]
    attachments = [
        make_loan_attachment_row(1, F04, f"{index}.txt", sentence)
        for index, sentence in enumerate(sentences)
    ]
    noise_dir = write_tables(tmp_path_factory.mktemp("noise"), attachments=attachments)
    input_dirs = dict.fromkeys(
        EXPECTED | EXPECTED_ROW_SUBSETS, example_dir
    ) | dict.fromkeys(NOISE_CASES, noise_dir)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job_name: JOBS[job_name](spark, input_dirs[job_name]).toArrow(),
                name,
            )
            for name in input_dirs
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert sorted(collect_sorted_rows(results[name].result()), key=repr) == sorted(
        EXPECTED[name], key=repr
    )


@pytest.mark.parametrize("name", EXPECTED_ROW_SUBSETS)
def test_job_output_contains_expected_rows(results, name):
    assert set(EXPECTED_ROW_SUBSETS[name]) <= set(
        collect_sorted_rows(results[name].result())
    )


@pytest.mark.parametrize("name", NOISE_CASES)
def test_noise_job_returns_short_and_long_matches(results, name):
    short_sentence, long_sentence = NOISE_CASES[name]
    assert len(short_sentence) < 50 <= len(long_sentence)
    assert collect_sorted_rows(results[name].result(), "sentence") == sorted(
        [(short_sentence,), (long_sentence,)]
    )


def test_review_sample_selects_lowest_hashes_per_stratum(spark, tables):
    dated_rows = [
        (firm_id, sentence)
        for firm_id in "12"
        for sentence in (SUPPLY_CHAIN_SENTENCE, VENDOR, CLIENT_SENTENCE)
    ]
    attachments = [
        make_loan_attachment_row(
            firm_id, F04, TXT, SUPPLY_CHAIN_SENTENCE, VENDOR, CLIENT_SENTENCE
        )
        for firm_id in "12"
    ]
    attachments += [
        make_attachment_row(
            firm_id, F05, TXT, f"A loan without a date. {SUPPLY_CHAIN_SENTENCE}"
        )
        for firm_id in "13"
    ]
    first, second, *_ = sorted(
        dated_rows, key=lambda row: hashlib.md5("|".join(row).encode()).hexdigest()
    )
    sample_df = JOBS["qc_review_sample"](spark, tables(attachments=attachments), size=2)
    expected = [
        ("dated", 1, *first),
        ("dated", 2, *second),
        ("undated", 1, "3", SUPPLY_CHAIN_SENTENCE),
    ]
    assert (
        collect_sorted_rows(sample_df, "stratum", "sample_no", "firm_id", "sentence")
        == expected
    )


def test_undated_loans_are_grouped_by_words_before_first_date(spark, tables):
    attachments = [
        make_attachment_row(
            1,
            F04,
            TXT,
            f"This loan was signed on May 1, 2004 and ends June 1, 2005. {SUPPLY_CHAIN_SENTENCE} {VENDOR}",
        ),
        make_attachment_row(
            1,
            F05,
            TXT,
            f"That LOAN WAS SIGNED ON June 1, 2005. {SUPPLY_CHAIN_SENTENCE} {SUPPLY_CHAIN_SENTENCE}",
        ),
        make_attachment_row(2, F04, TXT, "A loan, closed this day: July 1, 2007."),
        make_attachment_row(
            3, F04, TXT, f"A loan that names no day. {SUPPLY_CHAIN_SENTENCE}"
        ),
        make_attachment_row(4, F04, TXT, "This letter was signed on May 1, 2004."),
        make_loan_attachment_row(
            5, F04, TXT, "It was signed on May 1, 2004.", SUPPLY_CHAIN_SENTENCE
        ),
    ]
    expected = [("closed this day", 1, 1, 0), ("was signed on", 2, 1, 3)]
    assert (
        collect_sorted_rows(
            JOBS["qc_date_anchors"](spark, tables(attachments=attachments))
        )
        == expected
    )
