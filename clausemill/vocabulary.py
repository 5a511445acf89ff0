"""The built-in word lists, patterns and limits. `clausemill.rules` turns them into a configurable rule set."""

from clausemill.functions.patterns import Pattern

# An exhibit containing any of these words is classified as a loan document.
LOAN_WORDS = ("loan", "credit", "facility", "agreement", "indenture")

# This phrase makes a sentence relevant on its own.
SUPPLY_CHAIN = Pattern(r"\bsupply[\s-]chains?\b", starts=("supply",))
SUPPLY_CHAIN_SPELLINGS = (
    "supply chain",
    "supply chains",
    "supply-chain",
    "supply-chains",
)

# Counterparty terms, grouped by side of the supply chain. Text in parentheses is optional.
PARTY_TERMS = {
    "upstream": (
        "supplier(s)",
        "vendor(s)",
        "manufacturer(s)",
        "licensor(s)",
        "sub(-)contractor(s)",
        "service provider(s)",
    ),
    "downstream": (
        "customer(s)",
        "client(s)",
        "distributor(s)",
        "reseller(s)",
        "licensee(s)",
        "franchisee(s)",
    ),
}

# Terms indicating that a counterparty is mentioned as a trading partner, grouped by category.
OPERATIONAL_TERMS = {
    "relationship": (
        "relationship(s)",
        "relation(s)",
        "doing business",
        "goodwill",
        "franchise",
    ),
    "action": (
        "supply",
        "supplying",
        "supplied",
        "purchase",
        "purchasing",
        "procure",
        "procurement",
        "order(s)",
        "fulfill",
        "fulfillment",
        "ship",
        "shipping",
        "shipment(s)",
        "deliver",
        "delivery",
        "deliverables",
        "transport",
        "transportation",
        "provide services",
    ),
    "asset": (
        "agreement(s)",
        "contract(s)",
        "inventory",
        "stock",
        "material(s)",
        "goods",
        "product(s)",
        "service(s)",
        "part(s)",
        "component(s)",
        "equipment",
        "software",
    ),
}

# The basic rule matches any sentence containing one of these three keywords.
BASIC_KEYWORDS = {
    "supplier": Pattern(r"\bsuppliers?\b", starts=("supplier",)),
    "customer": Pattern(r"\bcustomers?\b", starts=("customer",)),
    "supply_chain": SUPPLY_CHAIN,
}

# Patterns for text that contains keywords but is not contract prose. Reasons are reported in this order.
NOISE_PATTERNS = {
    # Titles of court motions, and citations of the United States Code.
    "legal": (
        Pattern(
            r"motions?\s+(?:for|relating\s+to)\s+(?:authority|customers|entry|order|vendors)",
            starts=("motion",),
        ),
        Pattern(r"under\s+\d+\s+u\.s\.c\.\S*\s*$", starts=("under",)),
    ),
    # Horizontal rules, page markers, ledger headings, totals, and rows that start with a code and a number.
    "table": (
        Pattern(
            r"-{5}|\bpage\s+\d|\bvendor\s+id\b|\bap\s+aging\b|\btotal\s+[\d,]",
            starts=("-----", "page", "vendor", "ap ", "total"),
        ),
        Pattern(r"^\s*\w+\s+[\d,.]+\s", anchored=True),
    ),
    # Enumerated list items without sentence-ending punctuation.
    "list": (
        Pattern(
            r"^\s*(?:\(?[a-z0-9]{1,3}\)|[a-z0-9]{1,3}\.)\s.*[;:a-z0-9]\s*$",
            anchored=True,
        ),
    ),
    # The dot leaders of a table of contents.
    "dots": (Pattern(r"\.{3}", starts=("...",)),),
    # A heading followed by its page number.
    "page_number": (Pattern(r"\s\d+\s*$"),),
    # Only digits, punctuation and whitespace.
    "garbage": (Pattern(r"^[\d\W]+$", anchored=True),),
    # Definitions of terms.
    "definition": (
        Pattern(
            r'^\s*(?:["“][^"”]+["”]\s++(?:,?\s*as\s+used\s+(?:herein|in\s+this\s+\w+),?\s*)?'
            r"(?:shall\s+)?(?:mean|include)"
            r"|\(?[a-z0-9]+\)?\s*for\s+purposes\s+of\s+this\s+(?:agreement|indenture|section))",
            anchored=True,
        ),
    ),
}

# A period after one of these words, or after a single letter, does not end a sentence.
ABBREVIATIONS = (
    "inc",
    "corp",
    "co",
    "ltd",
    "no",
    "nos",
    "mr",
    "mrs",
    "ms",
    "dr",
    "jr",
    "sr",
    "st",
    "vs",
    "sec",
    "jan",
    "feb",
    "mar",
    "apr",
    "jun",
    "jul",
    "aug",
    "sep",
    "sept",
    "oct",
    "nov",
    "dec",
)

# Matches an effective-date prefix and captures the phrase up to the last year after it. If a prefix has no year
# after it, later prefixes before the next punctuation can be skipped too, unless that punctuation is their colon.
DATE_PHRASE_PATTERN = Pattern(
    r"(?:effective\s+(?:as\s+of|date)(?:\s*[:=])?|dated\s+as\s+of)([\w\s,]+\d{4})",
    skip=(
        r"(?=effective\s+(?:as\s+of|date)|dated\s+as\s+of).(?:(?!effective\s+(?:as\s+of|date)\s*[:=])[\w\s,])*+"
        r"|.(?-i:[^deDE]*+)"
    ),
)

# Limits, in characters: the minimum sentence length, and how far into a contract to search for its date.
MIN_SENTENCE_LENGTH = 50
DATE_WINDOW = 5000

# Placeholder for a missing name, date, industry or period.
UNKNOWN = "unknown"
