"""Entry point for ``python -m casewright``."""

import sys

from casewright.cli import main

sys.exit(main())
