"""Extract supply-chain language from contracts attached to company filings using Apache Spark."""

from clausemill.runner import BuildConfig, BuildResult, build
from clausemill.operators.dataset import build_dataset
from clausemill.operators.sentences import extract_records, find_sentences
from clausemill.operators.submissions import FilingSelection
from clausemill.rules import BASIC_RULES, DEFAULT_RULES, Rules
from clausemill.session import get_session

__all__ = [
    "BASIC_RULES",
    "DEFAULT_RULES",
    "BuildConfig",
    "BuildResult",
    "FilingSelection",
    "Rules",
    "build",
    "build_dataset",
    "extract_records",
    "find_sentences",
    "get_session",
]
