"""CLI entry point for `python -m fluxloom` and `spark-submit`."""

from fluxloom.cli import main

if __name__ == "__main__":
    main()
