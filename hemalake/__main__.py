"""CLI entry point for ``python -m hemalake`` and ``spark-submit``."""

from hemalake.cli import main

if __name__ == "__main__":
    main()
