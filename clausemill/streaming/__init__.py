"""Structured Streaming jobs that update results incrementally while a download runs.

Files can arrive a year late and duplicate sentences can be decades apart, so no job uses a watermark
and late data is never dropped. Each job stores its checkpoint next to its results and resumes
after a restart without losing or duplicating rows.
"""

from clausemill.streaming.base import StreamJob, read_arrivals
from clausemill.streaming.downloads import (
    DownloadProgress,
    FilingCompleteness,
    RefetchedFiles,
)
from clausemill.streaming.mining import DatasetStream, RecordStream, SubmissionStream

__all__ = [
    "DatasetStream",
    "DownloadProgress",
    "FilingCompleteness",
    "RecordStream",
    "RefetchedFiles",
    "StreamJob",
    "SubmissionStream",
    "read_arrivals",
]
