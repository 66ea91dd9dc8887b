"""Entry point of ``python -m boardtrail``."""

import sys

from boardtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
