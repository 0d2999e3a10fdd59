"""Run the command line as ``python -m chronowave`` or through ``spark-submit``."""

import sys

from chronowave.cli import main

if __name__ == "__main__":
    sys.exit(main())
