"""Run with ``python -m kerbside``, or pass this file to ``spark-submit``."""

import sys

from kerbside.cli import main

sys.exit(main())
