"""CLI entry point for `python -m wiretally` and `spark-submit`."""

import sys

from wiretally.cli import main

sys.exit(main())
