"""Entry point for ``python -m fleetgauge`` and for ``spark-submit``."""

from fleetgauge.cli import main

if __name__ == "__main__":
    main()
