"""CLI entry point for ``python -m wardstat`` and ``spark-submit``."""

from wardstat.cli import main

if __name__ == "__main__":
    main()
