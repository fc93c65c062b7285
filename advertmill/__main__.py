"""CLI entry point for `python -m advertmill` and spark-submit."""

from advertmill.cli import main

if __name__ == "__main__":
    main()
