"""CLI entry point for ``python -m keywharf`` and ``spark-submit``."""

from keywharf.cli import main

if __name__ == "__main__":
    main()
