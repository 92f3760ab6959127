"""Run with ``python -m kerbside.llm``, or pass this file to ``spark-submit``."""

import sys

from kerbside.llm.cli import main

sys.exit(main())
