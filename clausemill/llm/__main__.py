"""Command-line entry point: `python -m clausemill.llm JOB DATA_DIR [--save TABLE]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from clausemill.llm import jobs
from clausemill.session import get_session
from clausemill.sources.tables import check_no_path_overlap, table_path, write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.conversation_trie,
        jobs.document_languages,
        jobs.document_manifest,
        jobs.document_quality,
        jobs.nearest_vectors,
        jobs.packed_sequences,
        jobs.page_texts,
        jobs.shuffled_shards,
        jobs.similar_documents,
        jobs.token_round_trip,
        jobs.toxicity_scores,
        jobs.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with a one-line error message if a path is invalid."""
    parser = argparse.ArgumentParser(
        prog="clausemill.llm",
        description="\n".join(
            f"{name:20}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir", help="folder of the input tables, such as documents.parquet"
    )
    parser.add_argument(
        "--save",
        help="table to write the job's result to, instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    try:
        if args.save:
            input_paths = (
                table_path(args.data_dir, name)
                for name in ("documents", "labels", "pages")
            )
            check_no_path_overlap(spark, args.save, *input_paths)
            write_table(JOBS[args.job](spark, args.data_dir), args.save)
        else:
            JOBS[args.job](spark, args.data_dir).show(truncate=80)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


if __name__ == "__main__":
    main()
