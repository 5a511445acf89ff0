"""Input tables of edge-case rows. All data is synthetic, including the corrupted files."""

from datetime import date

from tests.support import (
    NBSP,
    BASE_TIMESTAMP,
    make_attachment_row,
    make_matching_sentence,
    make_document,
    make_envelope_row,
    make_filing_id,
    format_accession_number,
    make_loan_attachment_row,
    make_submission,
)

F04 = make_filing_id(2004)
F05 = make_filing_id(2005, 2)
F07 = make_filing_id(2007, 3)
F09 = make_filing_id(2009, 4)

NOISE_SENTENCES = [
    "The Debtors filed a Motion for Order approving payments to critical vendors.",
    "In 2004, the largest supplier shipped all products on time, see page 18... below.",
    "Relationships with Customers and Suppliers.......see the annex.",
    "“Eligible Vendor” shall mean any vendor that sells goods to the Borrower.",
    "*** 12345 67890 *** 12345 67890 *** 12345 67890 ### !",
]
LIST_ITEM = "(a) all contracts with any supplier or distributor of the Borrower;"
UNRELATED_SENTENCES = [
    f"The Borrower shall keep proper books for year {n} of the term." for n in range(5)
]
TRADE_SENTENCES = [
    "The Borrower buys most of its goods from its supplier Bolt & Nut Works, Inc. under a contract.",
    "The Borrower shall deliver all products to its customer CAFÉ   ROYAL on time each month.",
    "Acme Corp. is both a supplier and a customer under the agreement with Bolt Nut Works Inc today.",
    f"Each sub-contractor, Subcontractors and service{NBSP}providers provide services to a client client.",
]
PROPOSED_TERM_SENTENCES = [
    "Every Freight   Forwarder shall hold the goods until the Borrower asks for them.",
    "All prices are quoted F.O.B the harbour, unless the parties say otherwise.",
    "The supply chain of the R&D department is outside the scope of these terms.",
    "Each carrier counts the pallets (and C++ tools) before anything leaves the yard.",
]

ATTACHMENTS = [
    make_loan_attachment_row(
        10,
        F04,
        "0002-(EX-10.1)_a.txt",
        make_matching_sentence("steel"),
        make_matching_sentence("steel"),
        make_matching_sentence("tin"),
        *NOISE_SENTENCES,
        LIST_ITEM,
    ),
    make_loan_attachment_row(
        10,
        F04,
        "0003-(EX-10.2)_LOAN_b.htm",
        make_matching_sentence("steel"),
        *TRADE_SENTENCES,
        dated=f"May{NBSP}1,\n2004",
        hours=24,
    ),
    make_loan_attachment_row(
        10, F04, "0001-(8-k)_form.htm", make_matching_sentence("forms"), hours=24.01
    ),
    make_loan_attachment_row(
        10, F04, f"{format_accession_number(F04)}.txt", make_matching_sentence("copies")
    ),
    make_loan_attachment_row(
        10, F04, "old/0002-(EX-10.1)_a.txt", make_matching_sentence("drafts")
    ),
    make_loan_attachment_row(
        10, F04, "0004-(EX-101.INS)_c.HTM", make_matching_sentence("capitals")
    ),
    make_loan_attachment_row(
        10,
        F05,
        "0002-(ex-10)_a.htm",
        "See one dated as of May 1, 2004.",
        make_matching_sentence("STEEL"),
        dated="June 2, 2005",
    ),
    make_loan_attachment_row(
        10,
        F09,
        "0002-(8-K_A)_a.htm",
        "Effective Date: 2005-06-02.",
        make_matching_sentence("zinc"),
        *PROPOSED_TERM_SENTENCES,
        dated="July 3, 2009",
    ),
    make_loan_attachment_row(
        10,
        "misc",
        "_hidden, 5% & more.txt",
        "Changed as of July 3, 2009.",
        make_matching_sentence("tin"),
        dated="March 4, 2011",
    ),
    make_loan_attachment_row(
        "0010",
        format_accession_number(F07),
        "0002-(EX-4.1)_a.txt",
        make_matching_sentence("steel"),
        TRADE_SENTENCES[0],
        dated="February 30, 2007",
    ),
    make_loan_attachment_row(
        20,
        F04,
        "0003-(EX-10.2)_LOAN_b.htm",
        make_matching_sentence("steel"),
        TRADE_SENTENCES[1],
        dated="the ____ day of ______, 2004",
    ),
    make_loan_attachment_row(
        30,
        F07,
        "0002-(EX-10.1)_a.txt",
        make_matching_sentence("steel").replace(" ", "  ", 2),
        TRADE_SENTENCES[2],
        dated="January 1, 0000",
    ),
    make_loan_attachment_row(
        30,
        F07,
        "0003-(EX-10.1)_b.txt",
        "Contracts with Principal Customers and Suppliers of the Borrower 42",
    ),
    make_loan_attachment_row(30, F09, "0002-(EX-4)_i.htm", *UNRELATED_SENTENCES),
    make_loan_attachment_row(
        "tmp", F04, "0002-(EX-10.1)_a.txt", make_matching_sentence("scratch")
    ),
    make_loan_attachment_row(
        "40\n", F04, "0002-(EX-10.1)_a.txt", make_matching_sentence("line breaks")
    ),
    make_attachment_row(40, F05, "0001-(EX-99)_null.htm", None),
    make_attachment_row(40, F05, "0002-(EX-99)_empty.txt", b""),
    make_attachment_row(
        40, F05, "0003-(EX-99)_image.htm", "<HTML><IMG SRC='loan.gif'>&nbsp;</HTML>"
    ),
    make_attachment_row(40, F05, "0004-(GRAPHIC)_logo", b"\xff\xd8\xff\x00"),
    make_attachment_row(
        50,
        F05,
        "0002-(EX-10.1)_latin.txt",
        f"Loan\r\n{make_matching_sentence('café')}\r".encode("latin-1"),
    ),
    make_attachment_row(
        50,
        F05,
        "0003-(EX-10.2)_scan.txt",
        "loan " + "░▒" * 90 + " " + make_matching_sentence("scans"),
    ),
    make_attachment_row(
        50,
        F07,
        "0002-(EX-10.1)_late.txt",
        "credit " + "x" * 5000 + ". Effective Date: March 1, 2005",
    ),
    make_attachment_row(
        50,
        F07,
        "0003-(EX-10.2)_made.txt",
        f"This Loan is MADE on May 1, 2004. {make_matching_sentence('wool')}",
    ),
    make_attachment_row(
        50, F07, "0004-(EX-10.3)_letter.txt", "June 2, 2005\nOur loan of May 1, 2004"
    ),
    make_attachment_row(
        50,
        F09,
        "0002-(EX-99.1)_news.txt",
        "Loans and agreements. " + make_matching_sentence("news"),
    ),
    make_attachment_row(
        60,
        F09,
        "0002-(EX-10.1)_page.htm",
        f'<html lang="en"><p>Loan.</p> <p>{make_matching_sentence("web")}</p></html>',
    ),
    make_attachment_row(
        60,
        F09,
        "0003-(EX-10.2)_rich.htm",
        "\N{ZERO WIDTH NO-BREAK SPACE}<HTML><!-- x --><style>p{}</style><P>&#147;Loan&#148;\x01.</P>"
        f"<P>{make_matching_sentence('&quot;nuts&quot;, &amp;lt; bol<b>ts&#13;</b> &#x1F600;')}</P></HTML>",
    ),
]

BODY = f"Credit Agreement dated as of May 1, 2004. {make_matching_sentence('ore')}"
ACME = ("0000000010", "ACME CORP", "TOOLS [3420]")
BOLT = ("0000000020", "BOLT WORKS", "[3452]")
NAMELESS = ("10", " ", "TOOLS [1000]")
KEYLESS = ("0", "NOBODY", "")
OTHER = ("0000000077", "OTHER", "")
RENAMED = ("77", "RENAMED", "")
DOCUMENT_WITHOUT_TEXT = "<DOCUMENT>\n<TYPE>EX-1\n</DOCUMENT>"
JOINT_SUBMISSION = make_submission(
    F04,
    make_document("8-K", 1, "form.htm", BODY),
    make_document("EX-10.1", 2, "a.txt", BODY, "LOAN A/B"),
    make_document("GRAPHIC", 12345, "logo.jpg", ""),
    filers=[BOLT, ACME],
)
ENVELOPES = [
    make_envelope_row(10, F04, JOINT_SUBMISSION),
    make_envelope_row(10, F04, JOINT_SUBMISSION.replace("ore", "oil"), nested=True),
    make_envelope_row(20, F04, JOINT_SUBMISSION.replace("\n", "\r\n"), hours=48),
    make_envelope_row(
        10,
        F05,
        make_submission(F05, filers=[NAMELESS, KEYLESS], filed="20050230", count="x"),
    ),
    make_envelope_row(
        30,
        F07,
        make_submission(
            F07, make_document("EX-10.1", "two", "", BODY), filers=[OTHER], count=2
        ),
    ),
    make_envelope_row(
        30,
        F09,
        make_submission(
            F09,
            make_document("EX-4", 1, "i.htm", BODY),
            filers=[RENAMED],
            filed="20091231",
        ),
    ),
    make_envelope_row(40, F05, None),
    make_envelope_row(50, F05, "<html>Too many requests</html>"),
    make_envelope_row(
        50,
        F07,
        make_submission(F07, make_document("EX-10", 1, "x.txt", BODY), form="8-K/A")
        + "<DOCUMENT>\n<TYPE>cut",
    ),
    make_envelope_row(
        60,
        F09,
        make_submission(
            F09, DOCUMENT_WITHOUT_TEXT, filers=[("x", "SIXTY", "")], filed="20031231"
        ),
        nested=True,
    ),
]

TABLES = {
    "attachments": ATTACHMENTS,
    "envelopes": ENVELOPES,
    "redownloads": [
        (
            5,
            *make_loan_attachment_row(
                10,
                F04,
                "0003-(EX-10.2)_LOAN_b.htm",
                make_matching_sentence("copper"),
                hours=24,
            ),
        ),
        (
            5,
            *make_loan_attachment_row(
                10,
                F04,
                "0003-(EX-10.2)_LOAN_b.htm",
                make_matching_sentence("copper"),
                hours=24,
            ),
        ),
        (
            4,
            *make_loan_attachment_row(
                10,
                F04,
                "0003-(EX-10.2)_LOAN_b.htm",
                make_matching_sentence("lead"),
                hours=24,
            ),
        ),
        (9, *make_attachment_row(10, F04, "0003-(EX-10.2)_LOAN_b.htm", None, hours=99)),
        (
            1,
            *make_loan_attachment_row(
                10,
                F04,
                "0002-(EX-10.1)_a.txt",
                make_matching_sentence("stale"),
                hours=-1,
            ),
        ),
        (2, *make_attachment_row(40, F05, "0001-(EX-99)_null.htm", b"", hours=1)),
        (3, *make_attachment_row(40, F05, "0002-(EX-99)_empty.txt", b"", hours=1)),
        (
            6,
            *make_loan_attachment_row(
                70, F09, "0002-(EX-10.1)_new.txt", make_matching_sentence("gold")
            ),
        ),
        (7, *make_attachment_row(80, F09, "0002-(EX-10.1)_lost.txt", None)),
    ],
    "filing_index": [
        (
            f"data/10/{format_accession_number(F04)}.txt",
            "10",
            "Acme Corp",
            "8-K",
            date(2004, 3, 31),
        ),
        (
            f"data/10/{format_accession_number(F04)}.txt",
            "10",
            "ACME CORP",
            "8-K",
            date(2004, 3, 31),
        ),
        (
            f"data/10/{format_accession_number(F04)}.txt",
            "10",
            None,
            "8-K",
            date(2003, 12, 31),
        ),
        (
            f"data/10/{format_accession_number(F09)}.txt",
            "10",
            "ACME GROUP",
            "8-K/A",
            date(2009, 7, 3),
        ),
        (f"data/10/{format_accession_number(F05)}.txt", "10", "ACME", "8-K", None),
        (
            f"data/30/{format_accession_number(F09)}.txt",
            "30",
            "LATER NAME",
            "8-K",
            date(2010, 1, 4),
        ),
        (
            f"data/90/{format_accession_number(F04)}.txt",
            "90",
            "NEVER FETCHED",
            "8-K",
            None,
        ),
        (
            f"data/90/{format_accession_number(F04)}.txt",
            "90",
            "NEVER FETCHED",
            "8-K",
            None,
        ),
    ],
    "firm_map": [
        (7, "10", "ACME LATER", None),
        (1, "10", ' "Acme", Corp ', "ACM"),
        (2, "20", "", None),
        (3, "20", "Bolt & Nut Works Inc", "BNW"),
        (4, "0000000030", "Café Royal", None),
        (5, f"{NBSP}31 ", "CAFÉ ROYAL", None),
        (6, None, "NO KEY", None),
        (8, "n/a", "BAD KEY", None),
        (9, "000", "ZERO", None),
        (10, "", "EMPTY KEY", None),
        (11, "32", "Bolt Nut", None),
        (12, "33", "Borrower", None),
    ],
    "exhibit_links": [
        (f" https://host.example/data/10/{F04}/b.htm?x=/1#y\n", BASE_TIMESTAMP),
        (f"data/10/{F04}/b.htm", None),
        (f"/data/10/{F04}/LOAN_b.htm#top", BASE_TIMESTAMP),
        (f"https://host.example/data/010/{F04}/a.txt", BASE_TIMESTAMP),
        (f"https://host.example/data/10/{F04}/c.HTM", BASE_TIMESTAMP),
        (f"https://host.example/data/10/{F04[:9]}", BASE_TIMESTAMP),
        (None, BASE_TIMESTAMP),
    ],
    "sentence_reviews": [
        (1, "10", make_matching_sentence("steel"), True, BASE_TIMESTAMP),
        (2, "10", make_matching_sentence("tin"), False, BASE_TIMESTAMP),
        (2, "10", make_matching_sentence("tin"), False, BASE_TIMESTAMP),
        (3, None, make_matching_sentence("tin"), True, BASE_TIMESTAMP),
        (4, "10", NOISE_SENTENCES[0], False, BASE_TIMESTAMP),
        (5, "10", "Our customers.", True, BASE_TIMESTAMP),
        (6, "10", "Our customers.", None, BASE_TIMESTAMP),
        (7, "10", None, True, BASE_TIMESTAMP),
    ],
    "contract_reviews": [
        (1, "10", F04, "0002-(EX-10.1)_a.txt", True, BASE_TIMESTAMP),
        (1, "10", F04, "0002-(EX-10.1)_a.txt", True, BASE_TIMESTAMP),
        (2, "10", F04, "0002-(EX-10.1)_a.txt", False, BASE_TIMESTAMP),
        (3, "10", F05, "0002-(ex-10)_a.htm", True, BASE_TIMESTAMP),
        (4, "99", F05, "missing.htm", False, BASE_TIMESTAMP),
        (5, "30", F07, "0002-(EX-10.1)_a.txt", None, BASE_TIMESTAMP),
    ],
    "date_reviews": [
        (1, "10", F04, "0002-(EX-10.1)_a.txt", date(1999, 1, 1), BASE_TIMESTAMP),
        (2, "10", F04, "0002-(EX-10.1)_a.txt", date(2004, 5, 1), BASE_TIMESTAMP),
        (2, "10", F04, "0002-(EX-10.1)_a.txt", date(2004, 5, 1), BASE_TIMESTAMP),
        (3, "10", F05, "0002-(ex-10)_a.htm", None, BASE_TIMESTAMP),
        (4, "99", F05, "missing.htm", date(2005, 1, 1), BASE_TIMESTAMP),
    ],
    "keyword_terms": [
        ("haulage", "party", " freight \t forwarder "),
        ("haulage", "party", "Carrier"),
        ("haulage", "party", "carrier"),
        ("haulage", "operational", "pallets"),
        ("haulage", "core", "f.o.b"),
        ("haulage", "core", "harb"),
        ("strict", "noise", "R&D"),
        ("strict", "noise", "steel"),
        ("strict", "core", ""),
        ("symbols", "core", "c++"),
        ("symbols", "noise", "&"),
        ("parked", "idea", "prices"),
        ("parked", None, "prices"),
        ("parked", "core", None),
    ],
}
