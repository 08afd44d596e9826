"""CLI entry point for ``python -m offblock.llm`` and ``spark-submit``."""

from offblock.llm.cli import main

if __name__ == "__main__":
    main()
