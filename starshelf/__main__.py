"""Entry point for ``python -m starshelf`` and for ``spark-submit``."""

from starshelf.cli import main

if __name__ == "__main__":
    main()
