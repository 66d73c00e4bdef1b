"""Run one corpus job: ``python -m creditloom.llm JOB DATA_DIR [--option VALUE ...]``."""

import sys

from creditloom.command_line import main
from creditloom.llm.jobs import SECTIONS

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:], SECTIONS, "creditloom.llm"))
