"""Entry point for ``python -m rampwatch`` and for spark-submit."""

from rampwatch.cli import main

if __name__ == "__main__":
    main()
