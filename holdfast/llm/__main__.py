"""Entry point for running the corpus operators with ``python -m holdfast.llm`` or ``spark-submit``."""

import sys

from holdfast.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
