"""CLI entry point for the corpus jobs: ``python -m wardstat.llm <job> --data-dir ... --save ...``."""

from wardstat.cli import main
from wardstat.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
