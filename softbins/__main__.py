"""CLI entry point for ``python -m softbins`` and ``spark-submit softbins/__main__.py``."""

from softbins.cli import main

if __name__ == "__main__":
    main()
