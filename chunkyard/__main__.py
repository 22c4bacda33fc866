"""Entry point for ``python -m chunkyard`` and for ``spark-submit``."""

from chunkyard.cli import main

if __name__ == "__main__":
    main()
