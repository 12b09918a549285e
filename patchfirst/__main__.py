"""CLI entry point for ``python -m patchfirst`` and ``spark-submit``."""

from patchfirst.cli.main import main

if __name__ == "__main__":
    main()
