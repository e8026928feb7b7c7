"""Entry point for ``python -m farelake`` and ``spark-submit``."""

import sys

from farelake.cli import main

sys.exit(main())
