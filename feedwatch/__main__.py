"""Entry point for ``python -m feedwatch`` and ``spark-submit``."""

from feedwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
