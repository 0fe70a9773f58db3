"""Entry point for ``python -m weirwatch`` and for ``spark-submit``."""

from weirwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
