"""CLI entry point. Run ``python -m starhouse`` or pass this file to ``spark-submit``."""

import sys

from starhouse.cli import main

sys.exit(main())
