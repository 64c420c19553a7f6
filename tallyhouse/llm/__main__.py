"""Run the corpus reports and archive jobs from the command line: ``python -m tallyhouse.llm --help``."""

from collections.abc import Callable

from tallyhouse import cli
from tallyhouse.llm import queries, warc


def reports() -> dict[str, Callable]:
    """Reports built from a directory of corpus tables."""
    return _index_by_name(
        queries.benchmark_overlap,
        queries.declared_licenses,
        queries.near_duplicate_groups,
        queries.page_texts,
        queries.repeated_lines,
        queries.repeated_passages,
        queries.source_mix,
        queries.toxicity_scores,
    )


def archives() -> dict[str, Callable]:
    """Jobs that process WARC files."""
    return _index_by_name(
        warc.list_captures, warc.normalise, warc.read_index, warc.read_pages
    )


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


COMMANDS = {"report": reports, "archive": archives}

if __name__ == "__main__":
    cli.main(commands=COMMANDS)
