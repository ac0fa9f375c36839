"""Entry point for ``python -m biograph`` and for ``spark-submit``."""

import sys

from biograph.cli import main

if __name__ == "__main__":
    sys.exit(main())
