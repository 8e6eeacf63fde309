"""CLI entry point for ``python -m chargemart`` and ``spark-submit``."""

from chargemart.cli import main

if __name__ == "__main__":
    main()
