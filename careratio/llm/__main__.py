"""CLI entry point for `python -m careratio.llm` and spark-submit."""

from careratio.llm.cli import main

if __name__ == "__main__":
    main()
