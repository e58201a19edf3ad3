"""CLI entry point for ``python -m wharfinger`` and ``spark-submit``."""

from wharfinger.cli import main

if __name__ == "__main__":
    main()
