"""Entry point for ``python -m tabtrail`` and ``spark-submit``."""

import sys

from tabtrail.cli import main

sys.exit(main())
