"""CLI entry point. Run `python -m oddsmill`, or pass this file to `spark-submit`."""

from oddsmill.cli import main

if __name__ == "__main__":
    main()
