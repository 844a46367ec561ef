"""Entry point for ``python -m gripelens`` and spark-submit."""

import sys

from gripelens.cli import main

sys.exit(main())
