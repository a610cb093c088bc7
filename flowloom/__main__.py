"""CLI entry point: run `python -m flowloom`, or pass this file to `spark-submit`."""

from flowloom.cli import main

if __name__ == "__main__":
    main()
