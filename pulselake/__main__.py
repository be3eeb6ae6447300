"""CLI entry point for `python -m pulselake` and spark-submit."""

from pulselake.cli import main

if __name__ == "__main__":
    main()
