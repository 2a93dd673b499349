"""Entry point for ``python -m lendsight`` and for ``spark-submit``."""

from lendsight.cli import main

if __name__ == "__main__":
    main()
