"""CLI entry point for `python -m serieslake` and `spark-submit serieslake/__main__.py`."""

from serieslake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
