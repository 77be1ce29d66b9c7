"""CLI entry point for ``python -m gazeloom`` and ``spark-submit``."""

from gazeloom.cli import main

if __name__ == "__main__":
    main()
