"""Entry point for ``python -m blotter`` and ``spark-submit``."""

import sys

from blotter.cli import main

sys.exit(main())
