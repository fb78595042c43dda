"""Entry point for ``python -m cashloom`` and for ``spark-submit``."""

import sys

from cashloom.cli import main

sys.exit(main())
