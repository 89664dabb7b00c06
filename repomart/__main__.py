"""The entry point for ``python -m repomart`` and for ``spark-submit``."""

import sys

from repomart.cli import main

if __name__ == "__main__":
    sys.exit(main())
