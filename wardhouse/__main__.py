"""Entry point for ``python -m wardhouse`` and ``spark-submit wardhouse/__main__.py``."""

import sys

from wardhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
