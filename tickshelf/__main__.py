"""Entry point for ``python -m tickshelf`` and ``spark-submit``."""

from tickshelf.cli import main

if __name__ == "__main__":
    main()
