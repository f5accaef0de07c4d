"""CLI entry point for `python -m friperie` and spark-submit."""

from friperie.cli import main

if __name__ == "__main__":
    main()
