"""CLI entry point for ``python -m chartsweep`` and ``spark-submit``."""

from chartsweep.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
