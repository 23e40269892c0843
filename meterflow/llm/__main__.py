"""CLI entry point for the corpus queries: ``python -m meterflow.llm --help``."""

from meterflow.cli import main

if __name__ == "__main__":
    main(modules=["meterflow.llm.queries"])
