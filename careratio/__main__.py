"""CLI entry point for `python -m careratio` and spark-submit."""

from careratio.cli import main

if __name__ == "__main__":
    main()
