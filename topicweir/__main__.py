"""CLI entry point for ``python -m topicweir`` and ``spark-submit``."""

from topicweir.cli import main

if __name__ == "__main__":
    main()
