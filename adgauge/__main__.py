"""Entry point for ``python -m adgauge`` and spark-submit."""

from adgauge.cli import main

if __name__ == "__main__":
    main()
