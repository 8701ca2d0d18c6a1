"""Entry point for ``python -m quayside`` and ``spark-submit``."""

from quayside.cli import main

if __name__ == "__main__":
    main()
