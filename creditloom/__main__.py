"""Run one job: ``python -m creditloom JOB DATA_DIR [--option VALUE ...]``."""

import sys

from creditloom.command_line import main

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
