"""CLI entry point. Run with ``python -m candlemill`` or pass this file to ``spark-submit``."""

from candlemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
