"""CLI entry point for `python -m reachmill` and `spark-submit`."""

import sys

from reachmill.cli import main

sys.exit(main())
