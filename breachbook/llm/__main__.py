"""Run the corpus jobs from the command line: `python -m breachbook.llm`."""

import sys

from breachbook.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
