"""CLI entry point for ``python -m rosterdock`` and ``spark-submit``."""

from rosterdock.cli import main

if __name__ == "__main__":
    main()
