"""CLI entry point for ``python -m earmark`` and ``spark-submit``."""

from earmark.cli import main

if __name__ == "__main__":
    main()
