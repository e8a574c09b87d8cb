"""CLI entry point for ``python -m crashmart`` and ``spark-submit``."""

from crashmart.cli import main

if __name__ == "__main__":
    main()
