"""Entry point for ``python -m voltlake`` and ``spark-submit``."""

from voltlake.cli import main

if __name__ == "__main__":
    main()
