"""Entry point for ``python -m paystrata`` and ``spark-submit``."""

from paystrata.cli import main

if __name__ == "__main__":
    main()
