"""CLI entry point for `python -m pricelake` and spark-submit."""

from pricelake.cli import main

if __name__ == "__main__":
    main()
