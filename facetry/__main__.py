"""Entry point for ``python -m facetry`` and ``spark-submit``."""

import sys

from facetry.cli import main

if __name__ == "__main__":
    sys.exit(main())
