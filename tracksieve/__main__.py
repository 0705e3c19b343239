"""CLI entry point for ``python -m tracksieve`` and ``spark-submit``."""

from tracksieve.cli import main

if __name__ == "__main__":
    main()
