"""CLI entry point for the corpus jobs and queries: ``python -m shelfscope.llm --help``."""

from shelfscope.cli import build_parser, run_command
from shelfscope.registry import discover_entry_points

if __name__ == "__main__":
    jobs = discover_entry_points("llm.jobs")
    queries = discover_entry_points("llm.queries")
    run_command(build_parser("shelfscope.llm", jobs, queries), None)
