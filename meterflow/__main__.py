"""CLI entry point. Run with ``python -m meterflow`` or pass this file to ``spark-submit``."""

from meterflow.cli import main

if __name__ == "__main__":
    main()
