"""CLI entry point. Run ``python -m quayside``, or pass this file to ``spark-submit``."""

import sys

from quayside.cli import main

sys.exit(main())
