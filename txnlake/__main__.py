"""CLI entry point for `python -m txnlake` and `spark-submit`."""

import sys

from txnlake.cli import main

sys.exit(main())
