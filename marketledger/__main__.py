"""Entry point for ``python -m marketledger`` and for spark-submit."""

import sys

from marketledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
