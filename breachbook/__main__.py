"""Run a job: `python -m breachbook <job> <input> [<output>] [options]`."""

import sys

from breachbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
