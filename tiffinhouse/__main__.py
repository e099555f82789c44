"""Entry point for ``python -m tiffinhouse`` and ``spark-submit``."""

import sys

from tiffinhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
