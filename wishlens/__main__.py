"""Entry point for ``python -m wishlens``. This script can also be passed to ``spark-submit``."""

from wishlens.cli import main

if __name__ == "__main__":
    main()
