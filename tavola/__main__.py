"""``python -m tavola <command> ...``: see :mod:`tavola.cli`."""

import sys

from tavola.cli import main

sys.exit(main())
