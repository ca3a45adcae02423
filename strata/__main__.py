"""``python -m strata``: see :mod:`strata.cli`."""

import sys

from strata.cli import main

sys.exit(main())
