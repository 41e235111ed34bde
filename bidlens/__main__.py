"""Entry point for `python -m bidlens` and spark-submit."""

import sys

from bidlens.cli import main

sys.exit(main())
